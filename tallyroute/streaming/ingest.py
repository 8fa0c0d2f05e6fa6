"""Stage delivery pages as they land, and deduplicate their records."""

from datetime import date

from pyspark.sql import DataFrame

from tallyroute.operators.joins import null_safe_join
from tallyroute.plans.setup import create_tables
from tallyroute.plans.staging import assign_staging_ids, store_records
from tallyroute.runtime import materialize_with_metrics
from tallyroute.schemas import DELIVERY_RECORD, TableSpec, month_partition_expr
from tallyroute.sources.feeds import DELIVERY_FEED
from tallyroute.sources.pages import decode_pages
from tallyroute.streaming.runs import process_available_batches
from tallyroute.warehouse.layers import Warehouse
from tallyroute.warehouse.tables import Batch, Table

DISTINCT_DELIVERIES = TableSpec(
    "stg",
    "distinct_deliveries",
    DELIVERY_RECORD,
    period=month_partition_expr("order_ts"),
)


def ingest_pages(
    warehouse: Warehouse, pages: DataFrame, run_date: date | None = None
) -> None:
    """Stage the valid records from new pages and quarantine the rest.

    Progress is tracked only by the checkpoint. Rows are stamped with ``run_date``, which defaults to today.
    """

    def stage_batch(new_pages: DataFrame, batch: Batch) -> None:
        responses = new_pages.select(
            "page_id", "fetch_id", "page_offset", "http_status", "body"
        )
        decoded = decode_pages(responses.orderBy("page_id"), DELIVERY_FEED)
        records_with_ids = assign_staging_ids(warehouse, DELIVERY_FEED, decoded)
        store_records(
            warehouse, DELIVERY_FEED, records_with_ids, run_date or date.today(), batch
        )

    create_tables(warehouse, specs=[DELIVERY_FEED.staging])
    process_available_batches(warehouse, "ingest_pages", pages, stage_batch)


def get_new_distinct_rows(batch_df: DataFrame, target: Table) -> DataFrame:
    """Return the batch's distinct rows that are not yet in the month-partitioned ``target``, comparing on its columns.

    Duplicates are combined before the shuffle, and only the partitions that the batch touches are read.
    """
    records, metrics = materialize_with_metrics(
        batch_df.distinct(), periods=f"collect_set({target.spec.period})"
    )
    return null_safe_join(
        records,
        target.read(list(metrics["periods"])),
        list(target.spec.columns),
        "left_anti",
    )


def dedupe_deliveries(warehouse: Warehouse, staged: DataFrame) -> None:
    """Append the first occurrence of each delivery record, dropping duplicates however late they arrive.

    The stream is stateless. Each batch is anti-joined against the monthly output partitions that it touches.
    """
    table = warehouse.table(DISTINCT_DELIVERIES)

    def append_new_rows(batch_df: DataFrame, batch: Batch) -> None:
        table.append(table.rebalance(get_new_distinct_rows(batch_df, table)), batch)

    process_available_batches(
        warehouse, "dedupe_deliveries", staged.select(*DELIVERY_RECORD), append_new_rows
    )
