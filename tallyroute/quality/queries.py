"""Data quality checks and audits, exposed as named queries over a data directory."""

from collections.abc import Callable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tallyroute.plans.gate import validate_pending_facts
from tallyroute.quality import feeds, integrity, reconcile, staging
from tallyroute.runtime import create_literal_df
from tallyroute.schemas import (
    COURIER_PAGES,
    DELIVERY_PAGES,
    DM_COURIERS,
    STG_DELIVERIES,
)
from tallyroute.sources.feeds import FEEDS, Feed
from tallyroute.warehouse.layers import DEFAULT_RUN_DATE, Warehouse


def _audit_feeds(
    warehouse: Warehouse, audit_fn: Callable[[DataFrame, Feed], DataFrame]
) -> DataFrame:
    audit_dfs = (
        audit_fn(warehouse.read(feed.pages), feed).selectExpr(
            f"'{feed.name}' AS feed", "*"
        )
        for feed in FEEDS
    )
    return reduce(DataFrame.union, audit_dfs)


def audit_feed_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each fetch's received and missing records, failed requests, duplicate pages and whether it ended."""
    return _audit_feeds(Warehouse(spark, data_dir), feeds.audit_fetches)


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the field layouts observed in each feed, flagging those that are reordered or changed."""
    return _audit_feeds(Warehouse(spark, data_dir), feeds.record_layouts)


def check_value_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed values that cannot be staged: overlong IDs, invalid timestamps, malformed or out-of-range numbers."""
    return _audit_feeds(Warehouse(spark, data_dir), feeds.unfit_values)


def last_row_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point from which a fetch would resume after each delivery page."""
    return feeds.get_resume_points(Warehouse(spark, data_dir).read(DELIVERY_PAGES))


def profile_staging_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, null keys, out-of-range ratings, negative amounts and reversed timestamps per daily load."""
    return staging.profile_loads(Warehouse(spark, data_dir).read(STG_DELIVERIES))


def arrival_delay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many days each month's orders took to reach staging, to help size lookback windows."""
    return staging.compute_arrival_delays(
        Warehouse(spark, data_dir).read(STG_DELIVERIES)
    )


def check_unique(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Find pending source IDs that a plain insert would duplicate in their dimension."""
    return integrity.find_pending_key_collisions(Warehouse(spark, data_dir), run_date)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged rows missing an ID or timestamp required by the star schema loads."""
    return integrity.find_missing_staged_values(Warehouse(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact rows that reference an order, delivery or courier missing from its dimension."""
    return integrity.find_orphaned_facts(Warehouse(spark, data_dir))


def gate_fact_batch(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report whether the pending fact batch would pass strict constraints, with violation counts per rule."""
    result = validate_pending_facts(
        Warehouse.scratch(spark, copy_of=data_dir), run_date
    )
    rule_rows = [
        (rule.name, rule.blocking, count) for rule, count in result.violations.items()
    ]
    report_df = create_literal_df(
        spark,
        rule_rows,
        {"rule": "string", "blocking": "boolean", "violations": "bigint"},
    )
    return report_df.selectExpr(
        "*", f"{result.batch_rows}L AS batch_rows", f"{result.may_write} AS may_write"
    )


def reconcile_staging_to_fact(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Find orders that are pending, lost or never staged, or whose fact table amount differs from staging."""
    return reconcile.find_unreconciled_orders(Warehouse(spark, data_dir), run_date)


def reconcile_courier_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find couriers that are not yet loaded, renamed, or no longer listed in the feed."""
    warehouse = Warehouse(spark, data_dir)
    return reconcile.find_roster_differences(
        warehouse.read(COURIER_PAGES), warehouse.read(DM_COURIERS)
    )
