"""Daily refresh: stage feed pages, load the dimension and fact tables, and publish the ledger."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import functions as F

from tallyroute.functions.payout import STANDARD_TARIFF, Tariff
from tallyroute.operators.constraints import ConstraintError
from tallyroute.plans.facts import load_star_schema
from tallyroute.plans.gate import validate_pending_facts
from tallyroute.plans.late import load_late_facts, report_late_rows
from tallyroute.plans.ledger import LOOKBACK_MONTHS, publish_ledger
from tallyroute.plans.loads import LoadResult, commit_loads
from tallyroute.plans.setup import create_tables
from tallyroute.plans.staging import (
    StagingLoadResult,
    stage_courier_pages,
    stage_delivery_pages,
)
from tallyroute.runtime import run_concurrently
from tallyroute.schemas import (
    COURIER_PAGES,
    DELIVERY_PAGES,
    DM_ORDERS,
    FCT_DELIVERIES,
    TableSpec,
)
from tallyroute.warehouse.cursors import (
    READ_COURIER_PAGES,
    READ_DELIVERY_PAGES,
    Workflow,
)
from tallyroute.warehouse.layers import Warehouse
from tallyroute.warehouse.tables import WriteResult

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshResult:
    """Result of a refresh: the six load results by workflow key, and counts of late rows and published ledger rows."""

    loads: dict[str, LoadResult]
    late_rows: int
    ledger_rows: int


def stage_new_pages(
    warehouse: Warehouse, landed: Warehouse, run_date: date
) -> list[LoadResult]:
    """Stage unprocessed pages from the courier and delivery feeds concurrently."""

    def stage_feed(
        stage_fn: Callable[..., StagingLoadResult],
        spec: TableSpec,
        read_workflow: Workflow,
    ) -> StagingLoadResult:
        table = landed.existing(spec)
        last_page_id = warehouse.saved_cursor(read_workflow)
        if last_page_id is None:
            return stage_fn(warehouse, table.read(), run_date)
        pages_df = table.read_above({"page_id": last_page_id})
        min_fetch_id = pages_df.agg(F.min("fetch_id")).first()[0]
        fetch_pages_df = (
            pages_df
            if min_fetch_id is None
            else table.read_above({"fetch_id": min_fetch_id - 1})
        )
        return stage_fn(warehouse, pages_df, run_date, fetch_pages_df)

    courier_result, delivery_result = run_concurrently(
        warehouse.spark,
        lambda: stage_feed(stage_courier_pages, COURIER_PAGES, READ_COURIER_PAGES),
        lambda: stage_feed(stage_delivery_pages, DELIVERY_PAGES, READ_DELIVERY_PAGES),
    )
    page_cursors = {
        READ_COURIER_PAGES: courier_result.done_with_page,
        READ_DELIVERY_PAGES: delivery_result.done_with_page,
    }
    commit_loads(warehouse, courier_result, delivery_result, also=page_cursors)
    return [courier_result, delivery_result]


def refresh(
    warehouse: Warehouse,
    run_date: date,
    *,
    landed: Warehouse | None = None,
    strict: bool = False,
    load_late: bool = False,
    months_back: int = LOOKBACK_MONTHS,
    tariff: Tariff = STANDARD_TARIFF,
) -> RefreshResult:
    """Incrementally load every layer up to ``run_date``, creating the tables on the first run.

    Pages are read from the landing tables of ``landed`` (default: ``warehouse``), where page ids must be
    increasing. Each stage sees the writes of earlier stages and commits its cursors after writing its data,
    so a refresh that fails at any point is safe to rerun.

    Orders with a null id or conflicting records are quarantined; if ``strict``, they also abort the refresh
    before it modifies the star schema. Late orders are only reported unless ``load_late`` is set, and even
    then they are only paid if ``months_back`` covers their months.
    """
    create_tables(warehouse)
    staging_results = stage_new_pages(warehouse, landed or warehouse, run_date)
    if strict and (violations := validate_pending_facts(warehouse, run_date).blockers):
        raise ConstraintError(FCT_DELIVERIES.full_name, violations)

    def load_and_publish() -> tuple[list[LoadResult], WriteResult]:
        results = load_star_schema(warehouse, run_date)
        if load_late:
            logger.info(
                "loaded %d late orders", load_late_facts(warehouse, run_date).count
            )
        return results, publish_ledger(warehouse, run_date, months_back, tariff)

    pre_load_snapshot = warehouse.snapshot(DM_ORDERS, FCT_DELIVERIES)
    late_row_count, (star_results, ledger_result) = run_concurrently(
        warehouse.spark,
        lambda: report_late_rows(warehouse, run_date, pre_load_snapshot),
        load_and_publish,
    )
    commit_loads(warehouse, *star_results)
    logger.info(
        "published %d ledger rows; %d rows came late",
        ledger_result.count,
        late_row_count,
    )
    return RefreshResult(
        {result.workflow.key: result for result in (*staging_results, *star_results)},
        late_row_count,
        ledger_result.count,
    )
