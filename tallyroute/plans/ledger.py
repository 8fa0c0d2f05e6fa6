"""The courier ledger: what each courier is owed for each month of order time."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyroute.functions.casts import conform_to_schema
from tallyroute.functions.payout import STANDARD_TARIFF, Tariff
from tallyroute.functions.times import (
    first_of_month,
    to_year_month,
    settlement_month,
    timestamp_literal,
)
from tallyroute.schemas import (
    COURIER_LEDGER,
    DM_COURIERS,
    FCT_DELIVERIES,
    LEDGER_VALUE_COLUMNS,
)
from tallyroute.warehouse.layers import Warehouse
from tallyroute.warehouse.tables import WriteResult, periods_from

MONTH = ("settlement_year", "settlement_month")
COURIER_MONTH = ("courier_id_dwh", *MONTH)

# Number of previous months that a run settles in addition to the current month.
LOOKBACK_MONTHS = 2


def get_open_periods(run_date: date, months_back: int = LOOKBACK_MONTHS) -> range:
    """Return the months that a run recomputes. There is no upper bound."""
    return periods_from(to_year_month(first_of_month(run_date, months_back)))


def read_open_facts(
    warehouse: Warehouse, run_date: date, months_back: int = LOOKBACK_MONTHS
) -> DataFrame:
    """Read the facts for the open months, pruning all other partitions."""
    facts_df = warehouse.read(FCT_DELIVERIES, get_open_periods(run_date, months_back))
    return facts_df.where(
        f"order_ts >= {timestamp_literal(first_of_month(run_date, months_back))}"
    )


def add_settlement_month(facts_df: DataFrame) -> DataFrame:
    """Derive the settlement year and month from ``order_ts``, dropping rows where it is null."""
    return facts_df.where("order_ts IS NOT NULL").withColumns(
        settlement_month("order_ts")
    )


def aggregate_monthly_totals(facts_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate order count, order total, average rating, tips and ``extra_aggs`` per courier and month.

    Orders without a courier are grouped under a null key.
    """
    agg_exprs = (
        "count(*) AS orders_count",
        "sum(total_sum) AS orders_total_sum",
        "avg(rate) AS rate_avg",
        "sum(tip_sum) AS tips_sum",
    )
    return (
        add_settlement_month(facts_df)
        .groupBy(*COURIER_MONTH)
        .agg(*map(expr, agg_exprs), *extra_aggs)
    )


def add_payout_and_reward(
    totals_df: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Add ``payout`` and ``reward`` to monthly totals. Each is computed from exact values, then rounded to cents."""
    unrounded_df = totals_df.withColumn(
        "payout", tariff.payout("rate_avg", "orders_total_sum", "orders_count")
    )
    return _add_reward_and_round(unrounded_df, tariff)


def _add_reward_and_round(unrounded_df: DataFrame, tariff: Tariff) -> DataFrame:
    reward = tariff.reward("payout", "tips_sum")
    return unrounded_df.withColumns(
        {"reward": F.round(reward, 2), "payout": F.round("payout", 2)}
    )


def with_courier_names(
    totals_df: DataFrame, couriers_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``courier_name`` to aggregated rows. Joining after aggregation avoids skew from hot courier keys."""
    return totals_df.join(
        couriers_df.selectExpr("courier_id_dwh", "name AS courier_name"),
        "courier_id_dwh",
        how,
    )


def build_ledger(
    facts_df: DataFrame,
    couriers_df: DataFrame,
    tariff: Tariff = STANDARD_TARIFF,
    floor_per_order: bool = False,
) -> DataFrame:
    """Build ledger rows from the given facts. Evaluation fails if a value overflows its column type.

    The minimum payout applies to the monthly total, or to each order if ``floor_per_order`` is set.
    """
    if floor_per_order:
        unrounded_df = aggregate_monthly_totals(
            facts_df, tariff.payout_per_order("rate", "total_sum").alias("payout")
        )
        payouts_df = _add_reward_and_round(unrounded_df, tariff)
    else:
        payouts_df = add_payout_and_reward(aggregate_monthly_totals(facts_df), tariff)
    with_fees_df = payouts_df.withColumn(
        "order_processing_fee", tariff.processing_fee("orders_total_sum")
    )
    ledger_df = with_courier_names(with_fees_df, couriers_df).selectExpr(
        "*",
        "courier_id_dwh AS courier_id",
        "payout AS courier_order_sum",
        "tips_sum AS courier_tips_sum",
        "reward AS courier_reward_sum",
    )
    return conform_to_schema(
        ledger_df, {"courier_id": "bigint", **LEDGER_VALUE_COLUMNS}
    )


def store_ledger(
    warehouse: Warehouse, ledger_df: DataFrame, periods: range | None
) -> WriteResult:
    """Overwrite the given mart periods (all if None), assigning ids greater than any previous id."""
    first_id = warehouse.largest_key(COURIER_LEDGER) + 1
    with_ids_df = ledger_df.selectExpr(
        "*", f"{first_id} + monotonically_increasing_id() AS id"
    )
    return warehouse.table(COURIER_LEDGER).replace(with_ids_df, periods)


def publish_ledger(
    warehouse: Warehouse,
    run_date: date,
    months_back: int = LOOKBACK_MONTHS,
    tariff: Tariff = STANDARD_TARIFF,
) -> WriteResult:
    """Recompute the open months and atomically overwrite them in the mart.

    Deletes and inserts use the same window, so no month is duplicated and an open month without
    facts ends up empty. Older months are unchanged.
    """
    ledger_df = build_ledger(
        read_open_facts(warehouse, run_date, months_back),
        warehouse.read(DM_COURIERS),
        tariff,
    )
    return store_ledger(warehouse, ledger_df, get_open_periods(run_date, months_back))
