"""Read the quarantine table, summarize rejections and recover late records into staging."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, from_json, struct

from tallyroute.functions.casts import cast_columns
from tallyroute.functions.values import JSON_OPTIONS
from tallyroute.operators.bloom import bloom_prefilter
from tallyroute.operators.joins import null_safe_join, lookup_join
from tallyroute.plans.facts import get_loaded_order_ids
from tallyroute.plans.late import LATE_ROWS
from tallyroute.plans.staging import assign_staging_ids, add_load_metadata
from tallyroute.runtime import materialize, materialize_with_metrics
from tallyroute.schemas import DELIVERY_RECORD, MONEY_TOTAL, QUARANTINE, STG_DELIVERIES
from tallyroute.sources.feeds import DELIVERY_FEED
from tallyroute.warehouse.cursors import LOAD_FACTS, STAGE_COURIERS, STAGE_DELIVERIES
from tallyroute.warehouse.layers import Warehouse
from tallyroute.warehouse.tables import WriteResult

# Display names for quarantine jobs and reasons in the rejection summary.
JOB_NAMES = {
    STAGE_COURIERS.key: "stage_couriers",
    STAGE_DELIVERIES.key: "stage_deliveries",
    LOAD_FACTS.key: "load_fact_deliveries",
    LATE_ROWS: "load_fact_deliveries",
}
REASON_NAMES = {"after_end_marker": "after_end", "unknown_order": "null_order"}

_FIELDS = {
    "page_id": "bigint",
    "pos": "int",
    "http_status": "int",
    "late": "boolean",
    **DELIVERY_RECORD,
}


def read_quarantine(warehouse: Warehouse) -> DataFrame:
    """Read each entry's ``job`` and ``reason``, parsing any page metadata and delivery fields from its JSON record."""
    schema = ", ".join(f"{name} {data_type}" for name, data_type in _FIELDS.items())
    parsed_df = warehouse.read(QUARANTINE).withColumn(
        "record", from_json("record", schema, JSON_OPTIONS)
    )
    return parsed_df.select("job", "reason", "record.*")


def summarize_rejections(warehouse: Warehouse) -> DataFrame:
    """Count rejected pages or records per job and reason, and sum the amounts of orders with no matching fact.

    Duplicates count toward ``refused``, but their amounts are summed once. End markers and non-object elements are excluded.
    """
    is_end_marker = (
        f"job = '{STAGE_DELIVERIES.key}' AND http_status <=> {DELIVERY_FEED.end_status}"
    )
    rejected_df = materialize(
        read_quarantine(warehouse)
        .where(
            f"reason <> 'not_an_object' AND NOT ({is_end_marker}) AND (reason <> 'after_end_marker' OR pos = 0)"
        )
        .replace(JOB_NAMES, subset="job")
        .replace(REASON_NAMES, subset="reason")
        .selectExpr(
            "job",
            "if(contains(reason, ':'), 'bad_value', reason) AS reason",
            *DELIVERY_RECORD,
        )
    )
    record_counts_df = rejected_df.groupBy(*rejected_df.columns).count()
    loaded_df = get_loaded_order_ids(warehouse, among=rejected_df).selectExpr(
        "order_id", "true AS loaded"
    )
    is_amount_unknown = "reason IN ('unusable_page', 'after_end', 'bad_value')"
    sum_exprs = (
        expr(
            f"if({is_amount_unknown}, NULL, zeroifnull(sum(if(loaded, NULL, {column})))) AS {alias}"
        )
        for alias, column in (
            ("unsettled_sum", "order_sum"),
            ("unsettled_tips", "tip_sum"),
        )
    )
    summary_df = (
        lookup_join(record_counts_df, loaded_df, ["order_id"])
        .groupBy("job", "reason")
        .agg(F.sum("count").alias("refused"), *sum_exprs)
    )
    return cast_columns(
        summary_df, unsettled_sum=MONEY_TOTAL, unsettled_tips=MONEY_TOTAL
    )


def recover_late_records(warehouse: Warehouse, run_date: date) -> WriteResult:
    """Stage the records that were rejected only for being older than the staging cursor.

    Keeps the first occurrence of each record and skips those already staged, so reruns are idempotent.
    The quarantine table and cursors are unchanged.
    """
    late_df = read_quarantine(warehouse).where(
        f"job = '{STAGE_DELIVERIES.key}' AND reason = 'outside_window' AND late"
    )
    deduplicated_df = late_df.groupBy(*DELIVERY_RECORD).agg(
        F.min(struct("page_id", "pos")).alias("place")
    )
    deduplicated_df, metrics = materialize_with_metrics(
        deduplicated_df.select("place.*", *DELIVERY_RECORD),
        periods=f"collect_set({STG_DELIVERIES.period})",
    )
    staged_df = warehouse.read(STG_DELIVERIES, list(metrics["periods"])).select(
        *DELIVERY_RECORD
    )
    staged_df = bloom_prefilter(staged_df, deduplicated_df, *DELIVERY_RECORD).distinct()
    new_df = null_safe_join(
        deduplicated_df, staged_df, list(DELIVERY_RECORD), "left_anti"
    ).orderBy("page_id", "pos")
    return warehouse.table(STG_DELIVERIES).append(
        add_load_metadata(
            assign_staging_ids(warehouse, DELIVERY_FEED, new_df), run_date
        )
    )
