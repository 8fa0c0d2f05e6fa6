"""Shared helpers for incremental loads: reading pending batches and committing cursors.

A load writes its rows and returns a ``LoadResult``; ``commit_loads`` then saves the cursor. Loads are
idempotent, so a failure between the two steps only requires a rerun.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame

from tallyroute.runtime import materialize_with_metrics
from tallyroute.schemas import DELIVERY_RECORD, STG_COURIERS, STG_DELIVERIES
from tallyroute.warehouse.cursors import (
    LOAD_COURIERS,
    LOAD_DELIVERIES,
    LOAD_FACTS,
    LOAD_ORDERS,
    Cursor,
    Workflow,
)
from tallyroute.warehouse.layers import Warehouse
from tallyroute.warehouse.tables import greater_than_expr

logger = logging.getLogger(__name__)

# The staging column that each star schema workflow uses as its cursor.
TRACKED_COLUMNS = {
    LOAD_ORDERS: "order_ts",
    LOAD_DELIVERIES: "delivery_ts",
    LOAD_COURIERS: "id",
    LOAD_FACTS: "order_ts",
}
# The staging columns that each workflow reads. The source id must come first.
BATCH_COLUMNS = {
    LOAD_ORDERS: ("order_id", "order_ts"),
    LOAD_DELIVERIES: ("delivery_id", "delivery_ts"),
    LOAD_COURIERS: ("courier_id", "name", "id"),
    LOAD_FACTS: (*DELIVERY_RECORD, "id"),
}


@dataclass(frozen=True)
class LoadResult:
    """Result of a load: the inserted rows, the cursor to commit, and skipped counts by reason."""

    workflow: Workflow
    rows: DataFrame
    added: int
    cursor: Cursor | None
    left_out: Mapping[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class PendingBatch:
    """A materialized batch of staged rows.

    The next cursor is computed from the whole batch rather than the inserted rows, so a retry that
    inserts nothing still advances it.
    """

    rows: DataFrame
    next_cursor: Cursor | None
    size: int
    without_id: int


def read_pending_rows(
    warehouse: Warehouse, workflow: Workflow, run_date: date
) -> DataFrame:
    """Read staged rows strictly after a star schema workflow's cursor. Null timestamps never match."""
    return _read_after_any_cursor(warehouse, [workflow], run_date)


def _read_after_any_cursor(
    warehouse: Warehouse, workflows: Sequence[Workflow], run_date: date
) -> DataFrame:
    lower_bounds = {}
    for workflow in workflows:
        column = TRACKED_COLUMNS[workflow]
        cursor = warehouse.cursor(workflow, run_date)
        lower_bounds[column] = min(cursor, lower_bounds.get(column, cursor))
    return warehouse.existing(
        STG_DELIVERIES if workflows[0].tracks_time else STG_COURIERS
    ).read_above(lower_bounds)


def take_pending(
    warehouse: Warehouse, workflows: Sequence[Workflow], run_date: date
) -> list[PendingBatch]:
    """Materialize the workflows' pending batches in a single scan of their shared staging table."""
    conditions = [
        greater_than_expr(
            TRACKED_COLUMNS[workflow], warehouse.cursor(workflow, run_date)
        )
        for workflow in workflows
    ]
    metric_exprs = {}
    for workflow, condition in zip(workflows, conditions):
        metric_exprs[f"{workflow.key}_cursor"] = (
            f"max(if({condition}, {TRACKED_COLUMNS[workflow]}, NULL))"
        )
        metric_exprs[f"{workflow.key}_size"] = f"count_if({condition})"
        metric_exprs[f"{workflow.key}_without_id"] = (
            f"count_if({condition} AND {BATCH_COLUMNS[workflow][0]} IS NULL)"
        )
    columns = dict.fromkeys(
        column for workflow in workflows for column in BATCH_COLUMNS[workflow]
    )
    pending_df, metrics = materialize_with_metrics(
        _read_after_any_cursor(warehouse, workflows, run_date).select(*columns),
        **metric_exprs,
    )
    return [
        PendingBatch(
            pending_df.where(condition).select(*BATCH_COLUMNS[workflow]),
            *(
                metrics[f"{workflow.key}_{metric}"]
                for metric in ("cursor", "size", "without_id")
            ),
        )
        for workflow, condition in zip(workflows, conditions)
    ]


def commit_loads(
    warehouse: Warehouse,
    *results: LoadResult,
    also: Mapping[Workflow, Cursor | None] | None = None,
) -> None:
    """Save the cursors of loads whose data is already written, plus those in ``also``, and log each result."""
    warehouse.save_cursors(
        {result.workflow: result.cursor for result in results} | dict(also or {})
    )
    for result in results:
        logger.info(
            "%s: added %d rows, left out %s, cursor %s",
            result.workflow.key,
            result.added,
            {reason: count for reason, count in result.left_out.items() if count}
            or "none",
            "unchanged" if result.cursor is None else result.cursor,
        )
