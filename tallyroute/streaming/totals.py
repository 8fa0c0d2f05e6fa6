"""Streaming aggregations for the courier ledger and hourly order totals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, sha2, struct, to_json, unhex

from tallyroute.functions.payout import STANDARD_TARIFF, Tariff
from tallyroute.functions.times import hour_start
from tallyroute.functions.values import JSON_OPTIONS
from tallyroute.operators.upsert import upsert
from tallyroute.plans.ledger import (
    COURIER_MONTH,
    aggregate_monthly_totals,
    add_payout_and_reward,
    with_courier_names,
)
from tallyroute.runtime import materialize, materialize_with_metrics
from tallyroute.schemas import (
    COURIER_LEDGER,
    COURIER_MONTH_KEY,
    DELIVERY_RECORD,
    DM_COURIERS,
    MONEY,
    MONEY_TOTAL,
    TIME,
    TableSpec,
    month_partition_expr,
)
from tallyroute.streaming.ingest import get_new_distinct_rows
from tallyroute.streaming.runs import process_available_batches
from tallyroute.warehouse.layers import Warehouse
from tallyroute.warehouse.tables import Batch

LIVE_LEDGER = TableSpec(
    "cdm",
    "live_courier_ledger",
    {
        **COURIER_MONTH_KEY,
        "courier_name": "string",
        "orders_count": "bigint",
        "orders_total_sum": MONEY_TOTAL,
        "rate_avg": "double",
        "reward": MONEY,
    },
    period=COURIER_LEDGER.period,
)

_HOURLY_METRICS = {
    "records": "bigint",
    "unassigned": "bigint",
    "orders_sum": MONEY_TOTAL,
    "tips_sum": MONEY_TOTAL,
}
HOURLY_ORDERS = TableSpec(
    "cdm", "hourly_orders", {"hour_start": TIME, **_HOURLY_METRICS}, ("hour_start",)
)
COUNTED_RECORD_DIGESTS = TableSpec(
    "ops",
    "hourly_order_digests",
    {"hour_start": TIME, "digest": "binary"},
    period=month_partition_expr("hour_start"),
)


def track_ledger(
    warehouse: Warehouse, facts: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> None:
    """Aggregate facts per courier and month, and upsert the rows changed by each micro-batch."""
    ledger_table = warehouse.table(LIVE_LEDGER)

    def upsert_batch(totals_df: DataFrame, batch: Batch) -> None:
        changed_df, metrics = materialize_with_metrics(
            add_payout_and_reward(totals_df, tariff),
            periods=f"collect_set({LIVE_LEDGER.period})",
        )
        periods = list(metrics["periods"])
        updates_df = with_courier_names(
            changed_df, warehouse.read(DM_COURIERS)
        ).selectExpr(*LIVE_LEDGER.columns)
        ledger_table.replace(
            upsert(ledger_table.read(periods), updates_df, COURIER_MONTH),
            periods,
            batch,
        )

    process_available_batches(
        warehouse,
        "track_ledger",
        aggregate_monthly_totals(facts),
        upsert_batch,
        "update",
    )


def track_hourly_orders(warehouse: Warehouse, staged: DataFrame) -> None:
    """Aggregate records by order hour, deduplicating across batches with a digest table partitioned by month."""
    hourly_table = warehouse.table(HOURLY_ORDERS)
    digest_table = warehouse.table(COUNTED_RECORD_DIGESTS)
    records_df = staged.where("order_ts IS NOT NULL").select(
        unhex(sha2(to_json(struct(*DELIVERY_RECORD), JSON_OPTIONS), 256)).alias(
            "digest"
        ),
        hour_start("order_ts").alias("hour_start"),
        expr("if(courier_id IS NULL, 1, 0) AS unassigned"),
        expr("order_sum AS orders_sum"),
        expr("tip_sum AS tips_sum"),
    )

    def merge_batch(batch_df: DataFrame, batch: Batch) -> None:
        new_df = materialize(get_new_distinct_rows(batch_df, digest_table))
        combined_df = hourly_table.read().unionByName(
            new_df.selectExpr("* EXCEPT (digest)", "1 AS records")
        )
        sum_exprs = (expr(f"sum({name}) AS {name}") for name in _HOURLY_METRICS)
        # Commit totals first: until the digests are committed, a retried batch still treats the same records as new.
        hourly_table.replace(
            combined_df.groupBy("hour_start").agg(*sum_exprs), batch=batch
        )
        digest_table.append(digest_table.rebalance(new_df), batch)

    process_available_batches(warehouse, "track_hourly_orders", records_df, merge_batch)
