"""The streaming jobs, exposed as named queries over a data directory.

Each query replays stored tables through its job in several runs, which resume from the checkpoint, and
returns the job's final table. The output is written to a scratch warehouse.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyroute.plans.dimensions import DELIVERIES, ORDERS, with_source_ids
from tallyroute.schemas import (
    DELIVERY_PAGES,
    DELIVERY_RECORD,
    FACT_VALUES,
    FCT_DELIVERIES,
    STG_COURIERS,
    STG_DELIVERIES,
)
from tallyroute.streaming import couriers, ingest, star, totals
from tallyroute.streaming.runs import backfill_stream
from tallyroute.warehouse.layers import DEFAULT_RUN_DATE, Warehouse

_BY_LOAD_DATE = "unix_date(load_date)"


def resumable_ingest(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Stage each record of the landed delivery pages exactly once, however the pages are split across runs."""
    pages = Warehouse(spark, data_dir).read(DELIVERY_PAGES)
    warehouse = Warehouse.scratch(spark)
    backfill_stream(
        [pages], "page_id", partial(ingest.ingest_pages, warehouse, run_date=run_date)
    )
    return warehouse.read(STG_DELIVERIES).select("page_id", "pos", *DELIVERY_RECORD)


def stream_dedupe_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate re-fetched records in the delivery stream so that amounts are not double-counted."""
    warehouse = Warehouse.scratch(spark, copy_of=data_dir)
    backfill_stream(
        [warehouse.read(STG_DELIVERIES)],
        _BY_LOAD_DATE,
        partial(ingest.dedupe_deliveries, warehouse),
    )
    return warehouse.read(ingest.DISTINCT_DELIVERIES)


def stream_load_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load orders, deliveries and facts incrementally from the staging stream, and return the new facts."""
    warehouse = Warehouse.scratch(spark, copy_of=data_dir)
    existing_facts = warehouse.read(FCT_DELIVERIES)
    backfill_stream(
        [warehouse.read(STG_DELIVERIES)],
        "id",
        partial(star.feed_star, warehouse),
        runs=3,
    )
    new_facts = warehouse.read(FCT_DELIVERIES).join(
        existing_facts, "order_id_dwh", "left_anti"
    )
    facts_with_source_ids = with_source_ids(warehouse, new_facts, (ORDERS, DELIVERIES))
    return facts_with_source_ids.select(
        "order_id", "delivery_id", "courier_id_dwh", *FACT_VALUES
    )


def stream_courier_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each courier's monthly reward as facts arrive, including late-arriving facts."""
    warehouse = Warehouse.scratch(spark, copy_of=data_dir)
    facts = warehouse.read(FCT_DELIVERIES).drop(
        "delivery_id_dwh", "delivery_ts", "address"
    )
    backfill_stream([facts], "order_id_dwh", partial(totals.track_ledger, warehouse))
    return warehouse.read(totals.LIVE_LEDGER)


def stream_hourly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order counts and amounts by order hour, excluding re-fetched duplicates."""
    warehouse = Warehouse.scratch(spark, copy_of=data_dir)
    backfill_stream(
        [warehouse.read(STG_DELIVERIES)],
        _BY_LOAD_DATE,
        partial(totals.track_hourly_orders, warehouse),
    )
    return warehouse.read(totals.HOURLY_ORDERS)


def stream_courier_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each courier's orders into shifts. A late-arriving order can merge two shifts."""
    warehouse = Warehouse.scratch(spark, copy_of=data_dir)
    facts = warehouse.read(FCT_DELIVERIES).select(
        "order_id_dwh", "courier_id_dwh", "order_ts", "tip_sum"
    )
    backfill_stream([facts], "order_id_dwh", partial(couriers.track_shifts, warehouse))
    return warehouse.read(couriers.SHIFTS)


def stream_await_couriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold deliveries whose courier has not been staged yet, and return their release status and wait time."""
    warehouse = Warehouse.scratch(spark, copy_of=data_dir)
    deliveries = warehouse.read(STG_DELIVERIES).select(
        "id", "order_id", "courier_id", "load_date"
    )
    backfill_stream(
        [deliveries, warehouse.read(STG_COURIERS)],
        _BY_LOAD_DATE,
        partial(couriers.await_couriers, warehouse),
    )
    return warehouse.read(couriers.HELD_DELIVERIES).drop("load_date")


def stream_band_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event whenever a new rating moves a courier into another payout band for the month."""
    warehouse = Warehouse.scratch(spark, copy_of=data_dir)
    facts = warehouse.read(FCT_DELIVERIES).select(
        "order_id_dwh", "courier_id_dwh", "order_ts", "rate"
    )
    backfill_stream(
        [facts], "order_id_dwh", partial(couriers.track_band_changes, warehouse), runs=3
    )
    return warehouse.read(couriers.BAND_CHANGES)
