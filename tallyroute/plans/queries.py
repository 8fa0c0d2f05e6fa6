"""Load jobs exposed as named queries over a data directory.

Queries that write run against a scratch copy of the directory and read the result back, so they
preview the job's output without modifying the original data.
"""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyroute.functions.casts import cast_columns
from tallyroute.functions.times import format_micros
from tallyroute.plans import upkeep
from tallyroute.plans.dimensions import (
    COURIERS,
    DELIVERIES,
    DIMENSIONS,
    ORDERS,
    Dimension,
    load_dimension,
    with_source_ids,
)
from tallyroute.plans.facts import load_star_schema
from tallyroute.plans.history import NAME_HISTORY, build_name_history
from tallyroute.plans.late import classify_arrivals, load_late_facts
from tallyroute.plans.ledger import (
    build_ledger,
    read_open_facts,
    get_open_periods,
    publish_ledger,
)
from tallyroute.plans.loads import (
    TRACKED_COLUMNS,
    commit_loads,
    read_pending_rows,
    take_pending,
)
from tallyroute.plans.quarantine import recover_late_records, summarize_rejections
from tallyroute.plans.rebuild import rebuild, replay_dimension_loads
from tallyroute.plans.refresh import RefreshResult, refresh
from tallyroute.plans.restore import restore_dimensions
from tallyroute.plans.settle import settle
from tallyroute.plans.setup import create_tables, describe_tables
from tallyroute.plans.staging import stage_courier_pages, stage_delivery_pages
from tallyroute.runtime import scratch_path
from tallyroute.schemas import (
    COURIER_LEDGER,
    COURIER_PAGES,
    DELIVERY_PAGES,
    DELIVERY_RECORD,
    DM_COURIERS,
    FACT_VALUES,
    FCT_DELIVERIES,
    LEDGER_VALUE_COLUMNS,
    MONEY_TOTAL,
    STG_COURIERS,
    STG_DELIVERIES,
)
from tallyroute.warehouse.cursors import (
    LOAD_COURIERS,
    Workflow,
    cursor_literal,
    serialize_cursor,
)
from tallyroute.warehouse.layers import DEFAULT_RUN_DATE, Warehouse


def create_layer_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate an existing warehouse to typed, partitioned staging, star and mart tables, and return their counts."""
    warehouse = Warehouse.scratch(spark)
    create_tables(warehouse, source=Warehouse(spark, data_dir))
    return describe_tables(warehouse)


def stage_couriers(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Stage landed courier pages starting at the saved offset, and return the appended rows."""
    warehouse = Warehouse.scratch(spark, copy_of=data_dir)
    result = stage_courier_pages(warehouse, warehouse.read(COURIER_PAGES), run_date)
    commit_loads(warehouse, result)
    return result.rows.select("page_id", "pos", "id", "courier_id", "name")


def stage_deliveries(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Stage landed delivery pages from the cursor through the day before ``run_date``, and return the appended rows."""
    warehouse = Warehouse.scratch(spark, copy_of=data_dir)
    result = stage_delivery_pages(warehouse, warehouse.read(DELIVERY_PAGES), run_date)
    commit_loads(warehouse, result)
    return result.rows.select("page_id", "pos", "id", *DELIVERY_RECORD)


def _load_one_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension, run_date: date
) -> DataFrame:
    warehouse = Warehouse.scratch(spark, copy_of=data_dir)
    [batch] = take_pending(warehouse, [dimension.workflow], run_date)
    result, _ = load_dimension(
        warehouse, dimension, batch, consult_fact=dimension is ORDERS
    )
    commit_loads(warehouse, result)
    saved_cursor = cursor_literal(
        warehouse.reopen().cursor(dimension.workflow, run_date)
    )
    return result.rows.selectExpr(
        dimension.source_id,
        dimension.key,
        *dimension.attributes,
        f"{saved_cursor} AS saved_cursor",
    )


def load_dim_orders(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Assign surrogate keys to newly staged orders, and return them with the committed cursor."""
    return _load_one_dimension(spark, data_dir, ORDERS, run_date)


def load_dim_deliveries(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Assign surrogate keys to new deliveries. This dimension's cursor tracks ``delivery_ts``."""
    return _load_one_dimension(spark, data_dir, DELIVERIES, run_date)


def load_dim_couriers(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Insert new couriers with their first staged name. Existing couriers are not updated."""
    return _load_one_dimension(spark, data_dir, COURIERS, run_date)


def load_fact_deliveries(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Load the dimensions and then the fact table, and return the new facts with their source ids."""
    warehouse = Warehouse.scratch(spark, copy_of=data_dir)
    *dimension_results, fact_result = load_star_schema(warehouse, run_date)
    commit_loads(warehouse, *dimension_results, fact_result)
    output_df = with_source_ids(warehouse, fact_result.rows, DIMENSIONS)
    return output_df.select("order_id", "delivery_id", "courier_id", *FACT_VALUES)


def courier_ledger(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """What each courier is owed for the run date's month and the two before it."""
    warehouse = Warehouse(spark, data_dir)
    return build_ledger(
        read_open_facts(warehouse, run_date), warehouse.read(DM_COURIERS)
    )


def replace_trailing_months(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Republish the open months and return the full mart. ``kept_id`` is null for recomputed rows."""
    warehouse = Warehouse.scratch(spark, copy_of=data_dir)
    publish_ledger(warehouse, run_date)
    kept_id_expr = f"if({COURIER_LEDGER.period} < {get_open_periods(run_date).start}, id, NULL) AS kept_id"
    return warehouse.read(COURIER_LEDGER).selectExpr(kept_id_expr, "* EXCEPT (id)")


def _with_courier_source_ids(warehouse: Warehouse, mart_df: DataFrame) -> DataFrame:
    couriers_df = warehouse.read(DM_COURIERS).selectExpr(
        "courier_id_dwh AS courier_id", "courier_id_source"
    )
    return mart_df.join(couriers_df, "courier_id", "left")


def _mart_with_source_ids(warehouse: Warehouse) -> DataFrame:
    return _with_courier_source_ids(warehouse, warehouse.read(COURIER_LEDGER))


def _select_with_stable_keys(
    warehouse: Warehouse,
    refresh_result: RefreshResult,
    mart_df: DataFrame,
    *columns: str,
) -> DataFrame:
    """Select mart columns with the courier's source id and surrogate key, nulling keys assigned by this refresh."""
    new_couriers_df = refresh_result.loads[LOAD_COURIERS.key].rows.selectExpr(
        "courier_id_dwh AS courier_id", "true AS is_new"
    )
    return (
        _with_courier_source_ids(warehouse, mart_df)
        .join(new_couriers_df, "courier_id", "left")
        .selectExpr(
            "if(is_new, NULL, courier_id) AS kept_key", "courier_id_source", *columns
        )
    )


def refresh_warehouse(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Run the daily refresh and return the ledger for the open months. ``kept_key`` is null for new couriers."""
    warehouse = Warehouse.scratch(spark, copy_of=data_dir)
    refresh_result = refresh(warehouse, run_date)
    return _select_with_stable_keys(
        warehouse,
        refresh_result,
        warehouse.read(COURIER_LEDGER, get_open_periods(run_date)),
        *LEDGER_VALUE_COLUMNS,
    )


def summarize_quarantine(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Run the daily refresh and return rejection counts and unsettled amounts by job and reason."""
    warehouse = Warehouse.scratch(spark, copy_of=data_dir)
    refresh(warehouse, run_date)
    return summarize_rejections(warehouse)


def stage_late_records(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Stage the delivery pages, then recover and return the records rejected as older than the cursor."""
    warehouse = Warehouse.scratch(spark, copy_of=data_dir)
    commit_loads(
        warehouse,
        stage_delivery_pages(warehouse, warehouse.read(DELIVERY_PAGES), run_date),
    )
    return recover_late_records(warehouse, run_date).rows.select(
        "page_id", "pos", "id", *DELIVERY_RECORD
    )


def restore_dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore missing dimension rows from staging, and return the outcome for each orphaned foreign key."""
    return restore_dimensions(Warehouse.scratch(spark, copy_of=data_dir))


def settle_late_orders(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Settle the late orders skipped by the daily refresh, and return the affected courier-months."""
    warehouse = Warehouse.scratch(spark, copy_of=data_dir)
    name_col, year_col, month_col, *measure_cols = LEDGER_VALUE_COLUMNS
    refresh_result, settled_df = settle(warehouse, run_date)
    return _select_with_stable_keys(
        warehouse,
        refresh_result,
        settled_df,
        name_col,
        year_col,
        month_col,
        "late_orders",
        "reward_before",
        *measure_cols,
    )


def first_warehouse_load(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Run the initial load of an empty warehouse from the landed pages, and return the ledger."""
    warehouse = Warehouse.scratch(spark)
    refresh(warehouse, run_date, landed=Warehouse(spark, data_dir))
    return _mart_with_source_ids(warehouse).select(
        "courier_id_source", *LEDGER_VALUE_COLUMNS
    )


def restart_star_load(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Simulate a star schema load failing before its cursor commit, retry it, and report row counts and cursors."""
    interrupted_warehouse = Warehouse.scratch(spark, copy_of=data_dir)
    initial_results = load_star_schema(interrupted_warehouse, run_date)

    restarted_warehouse = interrupted_warehouse.reopen()
    retry_results = load_star_schema(restarted_warehouse, run_date)
    commit_loads(restarted_warehouse, *retry_results)

    committed_warehouse = restarted_warehouse.reopen()
    report_dfs = []
    specs = [*(dimension.spec for dimension in DIMENSIONS), FCT_DELIVERIES]
    for spec, initial_result, retry_result in zip(
        specs, initial_results, retry_results
    ):
        cursor = cursor_literal(committed_warehouse.saved_cursor(retry_result.workflow))
        cursor_ts, cursor_id = (
            (cursor, "NULL") if retry_result.workflow.tracks_time else ("NULL", cursor)
        )
        report_dfs.append(
            committed_warehouse.read(spec).selectExpr(
                f"'{spec.name}' AS table_name",
                "count(*) AS rows_after",
                f"{initial_result.added + retry_result.added}L AS rows_added",
                f"{retry_result.added}L AS rows_added_by_retry",
                f"CAST({cursor_ts} AS timestamp_ntz) AS cursor_ts",
                f"CAST({cursor_id} AS bigint) AS cursor_id",
            )
        )
    return reduce(DataFrame.union, report_dfs)


def replay_daily_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the daily order and delivery dimension loads, and return loaded and skipped counts per run."""
    return replay_dimension_loads(
        Warehouse.scratch(spark), Warehouse(spark, data_dir).read(STG_DELIVERIES)
    )


def rebuild_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully rebuild the star schema and mart from staging, including late rows, and return the ledger."""
    source = Warehouse(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    rebuild(warehouse, source.read(STG_DELIVERIES), source.read(STG_COURIERS))
    return _mart_with_source_ids(warehouse).select(
        "courier_id_source", *LEDGER_VALUE_COLUMNS
    )


def load_late_orders(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Load and return the late orders skipped by the fact cursor, so their couriers can be paid."""
    warehouse = Warehouse.scratch(spark, copy_of=data_dir)
    inserted_df = load_late_facts(warehouse, run_date).rows
    output_df = with_source_ids(warehouse, inserted_df, (ORDERS, DELIVERIES))
    return output_df.select("order_id", "delivery_id", "courier_id_dwh", *FACT_VALUES)


def split_late_rows(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Write the staged rows partitioned by arrival status: on time, late, untimed or already loaded."""
    warehouse = Warehouse(spark, data_dir)
    output_path = scratch_path(spark, "arrivals")
    classified_df = classify_arrivals(
        warehouse, warehouse.read(STG_DELIVERIES), run_date
    )
    classified_df.write.partitionBy("status").parquet(output_path)
    output_df = spark.read.schema(classified_df.schema).parquet(output_path)
    return output_df.select("id", "order_id", "order_ts", "status", "micros_behind")


def plan_pending_loads(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each star schema workflow's pending row count and the cursor its next run would commit."""
    warehouse = Warehouse(spark, data_dir)

    def summarize_backlog(workflow: Workflow) -> DataFrame:
        current_cursor = serialize_cursor(warehouse.cursor(workflow, run_date))
        max_expr = f"max({TRACKED_COLUMNS[workflow]})"
        next_cursor_expr = (
            format_micros(max_expr)
            if workflow.tracks_time
            else expr(f"string({max_expr})")
        )
        return (
            read_pending_rows(warehouse, workflow, run_date)
            .agg(expr("count(*) AS pending_rows"), next_cursor_expr.alias("latest"))
            .selectExpr(
                f"'{workflow.key}' AS workflow_key",
                f"'{workflow.field}' AS cursor_field",
                f"{warehouse.saved_cursor(workflow) is None} AS first_run",
                f"'{current_cursor}' AS current_value",
                "pending_rows",
                f"coalesce(latest, '{current_cursor}') AS next_value",
            )
        )

    return reduce(DataFrame.union, map(summarize_backlog, TRACKED_COLUMNS))


def upsert_courier_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest staged names into the courier dimension, and return each row with its change type."""
    merged_df = upkeep.upsert_couriers(Warehouse.scratch(spark, copy_of=data_dir))
    return merged_df.selectExpr(
        "courier_id_dwh AS kept_key", "courier_id_source", "name", "change"
    )


def courier_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each courier's name history with validity date ranges (SCD Type 2)."""
    warehouse = Warehouse.scratch(spark, copy_of=data_dir)
    return (
        warehouse.table(NAME_HISTORY)
        .replace(build_name_history(warehouse.read(STG_COURIERS)))
        .rows
    )


def compact_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate re-fetched deliveries in staging, and return each remaining row with its copy count."""
    warehouse = Warehouse.scratch(spark, copy_of=data_dir)
    upkeep.compact_deliveries(warehouse)
    return warehouse.read(STG_DELIVERIES).select(
        "id", *DELIVERY_RECORD, "load_date", "copies"
    )


def merge_delivery_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed's rating and address corrections into the fact table, and return the old and new values."""
    changes_df, facts_df = upkeep.merge_corrections(
        Warehouse.scratch(spark, copy_of=data_dir)
    )
    updated_df = facts_df.join(
        changes_df.select("order_id_dwh", "old_rate", "old_address"), "order_id_dwh"
    )
    return updated_df.select(
        "order_id_dwh", "order_ts", "old_rate", "rate", "old_address", "address"
    )


def repair_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill courier and delivery keys left null by late-arriving or skipped dimension rows."""
    changes_df, _ = upkeep.repair_keys(Warehouse.scratch(spark, copy_of=data_dir))
    return changes_df.select("order_id_dwh", "filled_courier_key", "filled_delivery_id")


def dedupe_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest published row per courier and month, and report the reward overstated by duplicates."""
    warehouse = Warehouse.scratch(spark, copy_of=data_dir)
    removed_totals_df = cast_columns(
        upkeep.dedupe_mart(warehouse), removed_reward_sum=MONEY_TOTAL
    )
    return (
        warehouse.read(COURIER_LEDGER)
        .join(removed_totals_df, "id")
        .select(
            *upkeep.LEDGER_GRAIN,
            "id",
            "orders_count",
            "courier_reward_sum",
            "removed_rows",
            "removed_reward_sum",
        )
    )
