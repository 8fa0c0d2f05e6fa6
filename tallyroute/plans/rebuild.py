"""Rebuild the star schema from staging, either as a full load or by replaying the daily loads."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from tallyroute.functions.payout import STANDARD_TARIFF, Tariff
from tallyroute.operators.joins import HotKeys
from tallyroute.plans.dimensions import (
    COURIERS,
    DELIVERIES,
    DIMENSIONS,
    ORDERS,
    Dimension,
    extend_dimension,
    with_surrogate_keys,
)
from tallyroute.plans.facts import (
    append_orders,
    deduplicate_records,
    merge_orders,
    get_staged_rows_for_orders,
)
from tallyroute.plans.ledger import build_ledger, store_ledger
from tallyroute.plans.loads import TRACKED_COLUMNS
from tallyroute.plans.setup import create_tables
from tallyroute.runtime import create_literal_df, materialize, run_concurrently
from tallyroute.schemas import DELIVERY_RECORD, DM_COURIERS, FCT_DELIVERIES, TIME
from tallyroute.warehouse.cursors import (
    LOAD_COURIERS,
    LOAD_DELIVERIES,
    LOAD_FACTS,
    LOAD_ORDERS,
)
from tallyroute.warehouse.layers import Warehouse
from tallyroute.warehouse.tables import Batch

_IS_COMPLETE = "order_id IS NOT NULL AND order_ts IS NOT NULL"
_REBUILD_STARTED_BATCH = Batch("rebuild", "started")


def _create_empty_star(warehouse: Warehouse) -> None:
    """Initialize an empty star schema. Raise if it has data, unless left by a rebuild that never saved its cursors."""
    fact_table = warehouse.table(FCT_DELIVERIES)
    tables = (
        fact_table,
        *(warehouse.table(dimension.spec) for dimension in DIMENSIONS),
    )
    non_empty_tables = [table for table in tables if table.manifest.parts]
    if non_empty_tables and not (
        _REBUILD_STARTED_BATCH.writer in fact_table.manifest.marks
        and _has_no_star_cursor(warehouse)
    ):
        table_names = ", ".join(table.spec.full_name for table in non_empty_tables)
        raise ValueError(
            f"a rebuild issues new keys and needs an empty star, but found {table_names}"
        )
    for table in dict.fromkeys((fact_table, *non_empty_tables)):
        table.clear(_REBUILD_STARTED_BATCH)
    create_tables(warehouse)


def _has_no_star_cursor(warehouse: Warehouse) -> bool:
    return all(warehouse.saved_cursor(workflow) is None for workflow in TRACKED_COLUMNS)


def rebuild(
    warehouse: Warehouse,
    deliveries_df: DataFrame,
    couriers_df: DataFrame,
    tariff: Tariff = STANDARD_TARIFF,
) -> None:
    """Populate an empty star schema and the mart from all staged deliveries and couriers, including late rows.

    Incomplete rows and conflicting orders are quarantined. The star schema cursors advance to the end of
    staging so daily runs can resume from there. Rerunning an interrupted rebuild starts from scratch.
    """
    _create_empty_star(warehouse)
    extend_dimension(warehouse, COURIERS, couriers_df)
    complete_df = deliveries_df.where(_IS_COMPLETE)
    keyed_df = with_surrogate_keys(
        warehouse, deduplicate_records(complete_df), [COURIERS], HotKeys(complete_df)
    )
    orders_df = materialize(merge_orders(keyed_df.drop("courier_id")))

    def load_facts_and_ledger() -> None:
        facts_df = append_orders(warehouse, orders_df.where("NOT conflicting")).rows
        store_ledger(
            warehouse,
            build_ledger(facts_df, warehouse.read(DM_COURIERS), tariff),
            periods=None,
        )

    def quarantine_rejected_rows() -> None:
        conflicts_df = orders_df.where("conflicting").selectExpr(
            "order_id", "'conflicting_order' AS reason"
        )
        incomplete_df = deliveries_df.where(f"NOT ({_IS_COMPLETE})").selectExpr(
            "id",
            *DELIVERY_RECORD,
            "if(order_id IS NULL, 'null_order', 'null_order_time') AS reason",
        )
        rejected_df = incomplete_df.unionByName(
            get_staged_rows_for_orders(complete_df, conflicts_df)
        )
        warehouse.quarantine("rebuild", rejected_df, Batch("rebuild", "all history"))

    _, _, (max_order_ts, max_delivery_ts), (max_courier_row_id,) = run_concurrently(
        warehouse.spark,
        load_facts_and_ledger,
        quarantine_rejected_rows,
        complete_df.selectExpr("max(order_ts)", "max(delivery_ts)").first,
        couriers_df.selectExpr("max(id)").first,
    )
    warehouse.save_cursors(
        {
            LOAD_ORDERS: max_order_ts,
            LOAD_FACTS: max_order_ts,
            LOAD_DELIVERIES: max_delivery_ts,
            LOAD_COURIERS: max_courier_row_id,
        }
    )


def replay_dimension_loads(warehouse: Warehouse, staged_df: DataFrame) -> DataFrame:
    """Replay one run per load date into empty order and delivery dimensions, and return per-run metrics.

    A run's starting cursors depend only on the maximum timestamps of earlier load dates. They are precomputed
    from daily aggregates, so all runs are processed in a single pass instead of one job per day.
    """
    _create_empty_star(warehouse)
    schedule_df, final_cursors = _schedule_runs(staged_df)
    # The schedule has one row per calendar day, so it is small enough to broadcast.
    with_cursors_df = staged_df.join(broadcast(schedule_df), "load_date")

    def replay_dimension(
        dimension: Dimension, start_col: str, count_col: str
    ) -> DataFrame:
        pending_df = with_cursors_df.where(
            f"{TRACKED_COLUMNS[dimension.workflow]} > {start_col}"
        )
        _, members_df = extend_dimension(
            warehouse,
            dimension,
            pending_df,
            "min(load_date) AS load_date",
            order=["load_date"],
        )
        return members_df.groupBy("load_date").agg(expr(f"count(*) AS {count_col}"))

    order_counts_df, delivery_counts_df = run_concurrently(
        warehouse.spark,
        partial(replay_dimension, ORDERS, "order_start", "new_orders"),
        partial(replay_dimension, DELIVERIES, "delivery_start", "new_deliveries"),
    )
    warehouse.save_cursors(final_cursors)
    return (
        with_cursors_df.groupBy("load_date", "order_cursor", "delivery_cursor")
        .agg(
            expr("count(*) AS staged_rows"),
            expr("count_if(order_ts <= order_start) AS late_rows"),
        )
        .join(order_counts_df, "load_date", "left")
        .join(delivery_counts_df, "load_date", "left")
        .fillna(0, ["new_orders", "new_deliveries"])
        .selectExpr(
            "* EXCEPT (order_cursor, delivery_cursor)",
            "order_cursor",
            "delivery_cursor",
        )
    )


def _schedule_runs(staged_df: DataFrame) -> tuple[DataFrame, dict]:
    """Return each load date's start and end cursors for orders and deliveries, plus the final cursors."""
    daily_max_timestamps = (
        staged_df.groupBy("load_date")
        .agg(F.max("order_ts"), F.max("delivery_ts"))
        .collect()
    )
    cursors = dict.fromkeys((LOAD_ORDERS, LOAD_DELIVERIES))
    runs = []
    for load_date, *max_timestamps in sorted(daily_max_timestamps):
        start_cursors = {
            workflow: cursor or workflow.first_cursor(load_date)
            for workflow, cursor in cursors.items()
        }
        for (workflow, start_cursor), max_ts in zip(
            start_cursors.items(), max_timestamps
        ):
            if max_ts and max_ts > start_cursor:
                cursors[workflow] = max_ts
        runs.append((load_date, *start_cursors.values(), *cursors.values()))
    cursor_schema = dict.fromkeys(
        ("order_start", "delivery_start", "order_cursor", "delivery_cursor"), TIME
    )
    return (
        create_literal_df(
            staged_df.sparkSession, runs, {"load_date": "date", **cursor_schema}
        ),
        cursors,
    )
