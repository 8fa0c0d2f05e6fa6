"""Streaming jobs with per-courier state: shifts, band changes, and deliveries pending a late-arriving courier.

Keyed streaming state would send all records of a fleet account to one task, and session windows
need a watermark that drops late orders. State is therefore stored in tables partitioned by month: each batch
is pre-aggregated and merged with the partitions it can affect, and only those partitions are rewritten.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from tallyroute.functions.payout import STANDARD_TARIFF, Tariff
from tallyroute.functions.times import to_year_month
from tallyroute.operators.joins import lookup_join
from tallyroute.operators.windows import SlicedWindow, running_sum
from tallyroute.plans.ledger import COURIER_MONTH, add_settlement_month
from tallyroute.runtime import run_concurrently
from tallyroute.schemas import (
    COURIER_LEDGER,
    COURIER_MONTH_KEY,
    MONEY_TOTAL,
    TIME,
    TableSpec,
    month_partition_expr,
)
from tallyroute.streaming.runs import process_available_batches
from tallyroute.warehouse.layers import Warehouse
from tallyroute.warehouse.tables import Batch, periods_from

SHIFTS = TableSpec(
    "cdm",
    "courier_shifts",
    {
        "courier_id_dwh": "bigint",
        "first_order_ts": TIME,
        "last_order_ts": TIME,
        "orders_count": "bigint",
        "tips_sum": MONEY_TOTAL,
    },
    period=month_partition_expr("last_order_ts"),
)

BAND_CHANGES = TableSpec(
    "cdm",
    "band_changes",
    {
        "order_id_dwh": "bigint",
        **COURIER_MONTH_KEY,
        "old_band": "int",
        "new_band": "int",
        "ratings": "bigint",
        "rate_avg": "double",
    },
)
RATING_TOTALS = TableSpec(
    "ops",
    "rating_totals",
    {**COURIER_MONTH_KEY, "votes": "bigint", "stars": "bigint"},
    period=COURIER_LEDGER.period,
)

COURIER_REGISTRATIONS = TableSpec(
    "ops",
    "courier_registrations",
    {
        "courier_id": "string",
        "registered_on": "date",
        "registration_id": "bigint",
        "courier_name": "string",
    },
)
# Released deliveries are partitioned by release month. Pending ones use this sentinel, which sorts after every month.
_PENDING_PERIOD = 999_999_999
HELD_DELIVERIES = TableSpec(
    "ops",
    "held_deliveries",
    {
        "id": "bigint",
        "order_id": "string",
        "courier_id": "string",
        "load_date": "date",
        "status": "string",
        "courier_name": "string",
        "waited_days": "int",
    },
    period=f"if(waited_days IS NULL, {_PENDING_PERIOD}, {month_partition_expr('date_add(load_date, waited_days)')})",
)


def merge_shifts(intervals: DataFrame, gap_hours: int) -> DataFrame:
    """Merge each courier's work intervals into shifts wherever they are at most ``gap_hours`` apart."""
    courier_window = Window.partitionBy("courier_id_dwh").orderBy("first_order_ts")
    preceding_window = courier_window.rowsBetween(Window.unboundedPreceding, -1)
    is_new_shift = expr(f"first_order_ts > worked_until + INTERVAL {gap_hours} HOURS")
    return (
        intervals.withColumn(
            "worked_until", F.max("last_order_ts").over(preceding_window)
        )
        .withColumn("shift", count_if(is_new_shift).over(courier_window))
        .groupBy("courier_id_dwh", "shift")
        .agg(
            expr("min(first_order_ts) AS first_order_ts"),
            expr("max(last_order_ts) AS last_order_ts"),
            expr("sum(orders_count) AS orders_count"),
            expr("sum(tips_sum) AS tips_sum"),
        )
        .drop("shift")
    )


def track_shifts(warehouse: Warehouse, facts: DataFrame, gap_hours: int = 2) -> None:
    """Sessionize each courier's orders into shifts, splitting at gaps over ``gap_hours``, regardless of arrival order.

    Orders in the same time bucket of that length always share a shift. Pre-aggregating each bucket into one
    interval leaves only a few rows per courier per day, however busy the account is.
    """
    shifts = warehouse.table(SHIFTS)

    def merge_batch(orders: DataFrame, batch: Batch) -> None:
        lookback_ts = orders.selectExpr(
            f"min(order_ts) - INTERVAL {gap_hours} HOURS"
        ).first()[0]
        if lookback_ts is None:
            return
        time_bucket = expr("date(order_ts)"), expr(f"hour(order_ts) DIV {gap_hours}")
        intervals = orders.groupBy("courier_id_dwh", *time_bucket).agg(
            expr("min(order_ts) AS first_order_ts"),
            expr("max(order_ts) AS last_order_ts"),
            expr("count(*) AS orders_count"),
            expr("sum(tip_sum) AS tips_sum"),
        )
        periods = periods_from(to_year_month(lookback_ts))
        merged = merge_shifts(
            shifts.read(periods).union(intervals.select(*SHIFTS.columns)), gap_hours
        )
        shifts.replace(merged, periods, batch)

    assigned_orders = facts.where("courier_id_dwh IS NOT NULL AND order_ts IS NOT NULL")
    process_available_batches(
        warehouse,
        "track_shifts",
        assigned_orders.select("courier_id_dwh", "order_ts", "tip_sum"),
        merge_batch,
    )


def detect_band_changes(ratings: DataFrame, tariff: Tariff) -> DataFrame:
    """Return the ratings that move a courier's running monthly average into another band.

    Each row holds a rating count (``votes``) and sum (``stars``). A row with a null order key holds the
    totals of the month's earlier ratings, and sorts first.
    """
    running_totals = SlicedWindow(COURIER_MONTH, ["order_id_dwh"]).compute(
        ratings, ratings=running_sum("votes"), total=running_sum("stars")
    )
    return running_totals.withColumns(
        {
            "old_band": tariff.band("try_divide(total - stars, ratings - votes)"),
            "new_band": tariff.band("total / ratings"),
            "rate_avg": expr("total / ratings"),
        }
    ).where("old_band <> new_band")


def track_band_changes(
    warehouse: Warehouse, facts: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> None:
    """Append an event for each rating that changes its courier's band. Facts must arrive in key order."""
    events = warehouse.table(BAND_CHANGES)
    totals = warehouse.table(RATING_TOTALS)

    def apply_ratings(new_ratings: DataFrame, batch: Batch) -> None:
        periods = new_ratings.selectExpr(
            f"collect_set({RATING_TOTALS.period})"
        ).first()[0]
        ratings = totals.read(periods).unionByName(
            new_ratings, allowMissingColumns=True
        )
        # Write events first: until the totals are committed, a retried batch starts from the same state.
        events.append(detect_band_changes(ratings, tariff), batch)
        new_totals = ratings.groupBy(*COURIER_MONTH).agg(
            expr("sum(votes) AS votes"), expr("sum(stars) AS stars")
        )
        totals.replace(new_totals, periods, batch)

    rated_orders = add_settlement_month(
        facts.where("courier_id_dwh IS NOT NULL AND rate IS NOT NULL")
    )
    rating_stream = rated_orders.selectExpr(
        *COURIER_MONTH, "order_id_dwh", "1L AS votes", "bigint(rate) AS stars"
    )
    process_available_batches(
        warehouse, "track_band_changes", rating_stream, apply_ratings
    )


def await_couriers(
    warehouse: Warehouse, deliveries: DataFrame, couriers: DataFrame
) -> None:
    """Hold deliveries staged before their courier, and release them when the courier is first staged.

    A registration date can only move earlier, so a delivery that was not held never needs rechecking.
    Held deliveries are re-evaluated when their registration date may have changed, so the result does
    not depend on how the two streams interleave.
    """
    registrations = warehouse.table(COURIER_REGISTRATIONS)
    held_deliveries = warehouse.table(HELD_DELIVERIES)
    delivery_columns = ("id", "order_id", "courier_id", "load_date")

    def match_deliveries(batch_df: DataFrame, batch: Batch) -> None:
        staged_couriers = batch_df.where("is_courier").select(
            "courier_id", "load_date", "id", "name"
        )
        earliest_registrations = (
            registrations.read()
            .union(staged_couriers)
            .groupBy("courier_id")
            .agg(
                expr(
                    "min(struct(registered_on, registration_id, courier_name)) AS first"
                )
            )
        )
        _, (first_month,) = run_concurrently(
            warehouse.spark,
            lambda: registrations.replace(
                earliest_registrations.select("courier_id", "first.*"), batch=batch
            ),
            staged_couriers.selectExpr(
                f"nvl(min({month_partition_expr('load_date')}), {_PENDING_PERIOD})"
            ).first,
        )
        periods = periods_from(first_month)
        deliveries_to_recheck = held_deliveries.read(periods).select(*delivery_columns)
        candidates = deliveries_to_recheck.union(
            batch_df.where("NOT is_courier").select(*delivery_columns)
        )
        deliveries_with_status = (
            lookup_join(candidates, registrations.read(), ["courier_id"])
            .where("registered_on IS NULL OR registered_on > load_date")
            .selectExpr(
                "*",
                "if(registered_on IS NULL, 'waiting', 'released') AS status",
                "datediff(registered_on, load_date) AS waited_days",
            )
        )
        held_deliveries.replace(deliveries_with_status, periods, batch)

    combined = deliveries.selectExpr(
        *delivery_columns, "false AS is_courier"
    ).unionByName(
        couriers.selectExpr(
            "id", "courier_id", "name", "load_date", "true AS is_courier"
        ),
        allowMissingColumns=True,
    )
    process_available_batches(
        warehouse,
        "await_couriers",
        combined.where("courier_id IS NOT NULL"),
        match_deliveries,
    )
