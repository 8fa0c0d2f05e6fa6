"""Load landed feed pages into the staging tables. Rows that are not staged are quarantined with a reason."""

from dataclasses import dataclass
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tallyroute.functions.times import midnight, timestamp_literal
from tallyroute.operators.numbering import number_rows
from tallyroute.plans.loads import LoadResult
from tallyroute.runtime import observe, run_concurrently
from tallyroute.schemas import EARLY_DELIVERIES, QUARANTINE, STG_DELIVERIES, TableSpec
from tallyroute.sources.feeds import COURIER_FEED, DELIVERY_FEED, Feed
from tallyroute.sources.pages import decode_pages, flag_pages_after_end
from tallyroute.warehouse.cursors import (
    LOAD_COURIERS,
    STAGE_COURIERS,
    STAGE_DELIVERIES,
    Workflow,
)
from tallyroute.warehouse.layers import Warehouse
from tallyroute.warehouse.tables import Batch, WriteResult


@dataclass(frozen=True)
class StagingLoadResult(LoadResult):
    """Result of a staging load. Pages up to ``done_with_page`` are not needed by later runs."""

    done_with_page: int | None = None


def stage_courier_pages(
    warehouse: Warehouse,
    pages: DataFrame,
    run_date: date,
    fetches: DataFrame | None = None,
) -> StagingLoadResult:
    """Append couriers starting at the saved feed offset. The new cursor is the next offset to request.

    If ``pages`` continues earlier fetches, ``fetches`` must contain all their pages so that end markers are detected.
    """
    offset = warehouse.cursor(STAGE_COURIERS, run_date)
    decoded = _decode_fetches(pages, COURIER_FEED, fetches)
    pending = decoded.where(
        f"pos IS NULL OR after_end OR page_offset + pos >= {offset}"
    )
    next_offset_sql = "max(if(after_end, NULL, page_offset + pos + 1))"
    return _stage_decoded_rows(
        warehouse, COURIER_FEED, STAGE_COURIERS, pending, next_offset_sql, run_date
    )


def stage_delivery_pages(
    warehouse: Warehouse,
    pages: DataFrame,
    run_date: date,
    fetches: DataFrame | None = None,
) -> StagingLoadResult:
    """Append records with ``order_ts`` from the saved cursor through the end of the day before ``run_date``.

    The window start is truncated to the second, as in feed requests, so the last second's records are
    restaged rather than missed. The new cursor is the latest staged ``order_ts``. Records before the window
    are quarantined as ``late``. Those after it are quarantined and deferred to ``EARLY_DELIVERIES`` for a later run.
    """
    start = timestamp_literal(
        warehouse.cursor(STAGE_DELIVERIES, run_date).replace(microsecond=0)
    )
    end = timestamp_literal(midnight(run_date))
    reason_sql = f"coalesce(reason, if(order_ts >= {start} AND order_ts < {end}, NULL, 'outside_window'))"
    records = _decode_fetches(pages, DELIVERY_FEED, fetches).withColumns(
        {
            "late": expr(f"reason IS NULL AND order_ts < least({start}, {end})"),
            "reason": expr(reason_sql),
        }
    )
    due_rows = None
    if (
        progress := _read_progress(warehouse, STG_DELIVERIES, STAGE_DELIVERIES)
    ).run_date:
        watermark = midnight(progress.run_date) - timedelta(microseconds=1)
        deferred = warehouse.table(EARLY_DELIVERIES).read_above({"order_ts": watermark})
        due_rows = deferred.where(
            f"order_ts < {end} AND page_id <= {progress.page}"
        ).orderBy("page_id", "pos")
    next_cursor_sql = "max(if(reason IS NULL, order_ts, NULL))"
    is_early_sql = f"reason = 'outside_window' AND order_ts >= {end}"
    return _stage_decoded_rows(
        warehouse,
        DELIVERY_FEED,
        STAGE_DELIVERIES,
        records,
        next_cursor_sql,
        run_date,
        is_early_sql,
        due_rows,
    )


class _StagingProgress(NamedTuple):
    """The last page and run date loaded into a table, committed atomically with the rows."""

    page: int = -(2**63) + 1
    run_date: date | None = None


def _read_progress(
    warehouse: Warehouse, spec: TableSpec, workflow: Workflow
) -> _StagingProgress:
    if marker := warehouse.table(spec).manifest.marks.get(f"{workflow.key} pages"):
        page, run_date = marker.split()
        return _StagingProgress(int(page), date.fromisoformat(run_date))
    return _StagingProgress()


def _decode_fetches(
    pages: DataFrame, feed: Feed, fetches: DataFrame | None
) -> DataFrame:
    """Decode pages into rows in (page_id, pos) order. Sorting the pages first also spreads parsing across partitions."""
    responses = pages.select(
        "page_id", "fetch_id", "page_offset", "http_status", "body"
    )
    flagged = flag_pages_after_end(
        responses, feed, pages if fetches is None else fetches
    )
    decoded = decode_pages(flagged.orderBy("page_id"), feed)
    return decoded.withColumn(
        "reason", expr("if(after_end AND pos IS NOT NULL, 'after_end_marker', reason)")
    )


def _stage_decoded_rows(
    warehouse: Warehouse,
    feed: Feed,
    workflow: Workflow,
    decoded: DataFrame,
    next_cursor_sql: str,
    run_date: date,
    is_early_sql: str = "false",
    due_rows: DataFrame | None = None,
) -> StagingLoadResult:
    """Stage or quarantine the decoded rows, preceded by any previously deferred ``due_rows``.

    Each table skips the pages it has already loaded, so a rerun writes no duplicates even if new pages have landed.
    """
    rows = decoded.withColumn("waited", lit(False))
    if due_rows is not None:
        rows = due_rows.withColumn("waited", lit(True)).unionByName(
            rows, allowMissingColumns=True
        )
    observed, observation = observe(
        rows,
        {
            "next_cursor": next_cursor_sql,
            "last_page": "max(if(waited, NULL, page_id))",
            "early": f"count_if({is_early_sql})",
            "outside_window": "count_if(reason = 'outside_window')",
            "rejected": "count_if(reason <> 'outside_window')",
        },
    )
    numbered = assign_staging_ids(warehouse, feed, observed)
    metrics = observation.get

    def prepare_batch(spec: TableSpec, condition: str) -> tuple[DataFrame, Batch]:
        progress = _read_progress(warehouse, spec, workflow)
        page = (
            progress.page
            if metrics["last_page"] is None
            else max(progress.page, metrics["last_page"])
        )
        batch = Batch(
            f"{workflow.key} pages",
            f"{page} {max(run_date, progress.run_date or run_date)}",
        )
        return (
            numbered.where(
                f"({condition}) AND (waited OR page_id > {progress.page})"
            ).drop("waited"),
            batch,
        )

    def write_staging() -> WriteResult:
        if metrics["early"]:
            warehouse.table(EARLY_DELIVERIES).append(
                *prepare_batch(EARLY_DELIVERIES, is_early_sql)
            )
        valid_rows, batch = prepare_batch(feed.staging, "reason IS NULL")
        return warehouse.table(feed.staging).append(
            add_load_metadata(valid_rows, run_date), batch
        )

    def write_quarantine() -> None:
        rejected_rows, batch = prepare_batch(QUARANTINE, "reason IS NOT NULL")
        warehouse.quarantine(workflow.key, rejected_rows.drop("id"), batch)

    write_result, _ = run_concurrently(warehouse.spark, write_staging, write_quarantine)
    excluded_counts = {
        reason: metrics[reason] for reason in ("outside_window", "rejected")
    }
    return StagingLoadResult(
        workflow,
        *write_result,
        metrics["next_cursor"],
        excluded_counts,
        metrics["last_page"],
    )


def add_load_metadata(records: DataFrame, run_date: date) -> DataFrame:
    """Add the ``load_date`` and ``copies`` columns for new staging rows."""
    return records.selectExpr("*", f"DATE'{run_date}' AS load_date", "1L AS copies")


def assign_staging_ids(
    warehouse: Warehouse, feed: Feed, decoded: DataFrame
) -> DataFrame:
    """Assign ids in row order, starting after the highest id ever issued for the feed's staging table."""

    def get_max_id() -> int:
        # The courier dimension's cursor is also a staging id, and persists after staging rows are purged.
        dimension_cursor = (
            warehouse.saved_cursor(LOAD_COURIERS) if feed is COURIER_FEED else None
        )
        return max(warehouse.largest_key(feed.staging), dimension_cursor or 0)

    numbered, max_id = run_concurrently(
        warehouse.spark, lambda: number_rows(decoded, "id", 1), get_max_id
    )
    return numbered.withColumn("id", expr(f"id + {max_id}"))


def store_records(
    warehouse: Warehouse, feed: Feed, numbered: DataFrame, run_date: date, batch: Batch
) -> WriteResult:
    """Append valid records to staging and rejected records to quarantine. Both writes are idempotent per batch."""
    valid_rows = add_load_metadata(numbered.where("reason IS NULL"), run_date)
    rejected_rows = numbered.where("reason IS NOT NULL").drop("id")
    write_result, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(feed.staging).append(valid_rows, batch),
        lambda: warehouse.quarantine(f"stg_{feed.name}", rejected_rows, batch),
    )
    return write_result
