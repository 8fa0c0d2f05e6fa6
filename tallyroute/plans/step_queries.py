"""Named queries for the individual steps of the daily run, used to trace a value back through the layers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr

from tallyroute.functions import times
from tallyroute.functions.casts import cast_columns
from tallyroute.functions.payout import STANDARD_TARIFF
from tallyroute.operators.joins import lookup_join
from tallyroute.operators.upsert import upsert
from tallyroute.plans import ledger
from tallyroute.plans.dimensions import (
    COURIERS,
    DIMENSIONS,
    ORDERS,
    extend_dimension,
    with_surrogate_keys,
)
from tallyroute.plans.facts import deduplicate_records, merge_orders
from tallyroute.plans.ledger import COURIER_MONTH, MONTH
from tallyroute.plans.loads import read_pending_rows
from tallyroute.plans.upkeep import LEDGER_GRAIN, upsert_table
from tallyroute.schemas import (
    COURIER_LEDGER,
    COURIER_PAGES,
    DELIVERY_PAGES,
    DELIVERY_RECORD,
    DM_COURIERS,
    FCT_DELIVERIES,
    LAYER_TABLES,
    LEDGER_VALUE_COLUMNS,
    MONEY,
    STG_COURIERS,
    STG_DELIVERIES,
)
from tallyroute.sources.feeds import COURIER_FEED, DELIVERY_FEED
from tallyroute.sources.pages import decode_pages, extract_page_records
from tallyroute.warehouse.cursors import (
    LOAD_COURIERS,
    LOAD_DELIVERIES,
    LOAD_FACTS,
    LOAD_ORDERS,
    STAGE_DELIVERIES,
)
from tallyroute.warehouse.layers import DEFAULT_RUN_DATE, Warehouse


def decode_json_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw courier records from all usable pages, before validation."""
    records = extract_page_records(
        Warehouse(spark, data_dir).read(COURIER_PAGES), COURIER_FEED
    )
    return records.selectExpr(
        "page_id", "pos", "record._id AS courier_id", "record.name AS name"
    )


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast delivery records to the staging types, with invalid values as null and the first error in ``reason``."""
    decoded = decode_pages(
        Warehouse(spark, data_dir).read(DELIVERY_PAGES), DELIVERY_FEED
    )
    return decoded.where("pos IS NOT NULL").select(
        "page_id", "pos", *DELIVERY_RECORD, "reason"
    )


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged deliveries, including duplicates, to a new month-partitioned table and read them back."""
    staged = Warehouse(spark, data_dir).read(STG_DELIVERIES)
    write_result = Warehouse.scratch(spark).table(STG_DELIVERIES).append(staged)
    return write_result.rows.select("id", *DELIVERY_RECORD, "load_date")


def scan_layer_table(
    spark: SparkSession, data_dir: str, table: str = "dds.fct_deliveries"
) -> DataFrame:
    """Read a staging, star schema or mart table with its declared schema."""
    return Warehouse(spark, data_dir).read(
        {spec.full_name: spec for spec in LAYER_TABLES}[table]
    )


def count_loaded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged rows per feed and load date, with a running total."""
    warehouse = Warehouse(spark, data_dir)
    couriers = warehouse.read(STG_COURIERS).selectExpr(
        "'couriers' AS feed", "load_date"
    )
    deliveries = warehouse.read(STG_DELIVERIES).selectExpr(
        "'deliveries' AS feed", "load_date"
    )
    counts = (
        couriers.union(deliveries)
        .groupBy("feed", "load_date")
        .agg(expr("count(*) AS loaded_rows"))
    )
    return counts.selectExpr(
        "*",
        "sum(loaded_rows) OVER (PARTITION BY feed ORDER BY load_date) AS total_rows",
    )


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staging run's candidate cursor values: the maximum id, order time and delivery time."""
    aggregates = (
        expr(f"max({column}) AS last_{column}")
        for column in ("id", "order_ts", "delivery_ts")
    )
    return (
        Warehouse(spark, data_dir)
        .read(STG_DELIVERIES)
        .groupBy("load_date")
        .agg(*aggregates)
    )


def format_cursor_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each staging run's latest order time as a stored cursor and as the next request's lower bound."""
    return high_water_mark(spark, data_dir).select(
        "load_date",
        times.format_micros("last_order_ts").alias("cursor_text"),
        times.format_seconds("last_order_ts").alias("request_from"),
    )


def cursor_json_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cursor JSON that would rewind staging to the end of each run, and parse the timestamp back."""
    cursor_json_sql = f"to_json(named_struct('{STAGE_DELIVERIES.field}', cursor_text)) AS workflow_settings"
    serialized = format_cursor_timestamp(spark, data_dir).selectExpr(
        "load_date", cursor_json_sql
    )
    return serialized.withColumn(
        "cursor_ts", STAGE_DELIVERIES.read_cursor("workflow_settings")
    )


def load_window_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the window an initial load would request on each load date, and count that date's rows within it."""
    bounded = (
        Warehouse(spark, data_dir)
        .read(STG_DELIVERIES)
        .withColumn(
            "window_start",
            times.day_start("load_date", STAGE_DELIVERIES.look_back_days),
        )
        .withColumn("window_end", times.day_start("load_date"))
    )
    return bounded.groupBy("load_date", "window_start", "window_end").agg(
        expr("count(*) AS staged_rows"),
        expr(
            "count_if(order_ts >= window_start AND order_ts < window_end) AS rows_in_window"
        ),
    )


def month_start_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first open month on each load date and the number of rows that arrived for closed months."""
    staged = Warehouse(spark, data_dir).read(STG_DELIVERIES)
    return (
        staged.withColumn(
            "first_open_month", times.month_start("load_date", ledger.LOOKBACK_MONTHS)
        )
        .groupBy("load_date", "first_open_month")
        .agg(
            expr(
                "count_if(date(order_ts) < first_open_month) AS rows_for_closed_months"
            )
        )
    )


def orders_after_cursor(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the pending batch for the order dimension."""
    return read_pending_rows(Warehouse(spark, data_dir), LOAD_ORDERS, run_date).select(
        "order_id", "order_ts"
    )


def deliveries_after_cursor(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the pending batch for the delivery dimension."""
    return read_pending_rows(
        Warehouse(spark, data_dir), LOAD_DELIVERIES, run_date
    ).select("delivery_id", "delivery_ts")


def couriers_after_id(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the pending batch for the courier dimension."""
    return read_pending_rows(
        Warehouse(spark, data_dir), LOAD_COURIERS, run_date
    ).select("id", "courier_id", "name")


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged order's surrogate key, assigning new keys in lexicographic order of ``order_id``."""
    warehouse = Warehouse.scratch(spark, copy_of=data_dir)
    return extend_dimension(
        warehouse, ORDERS, warehouse.read(STG_DELIVERIES), order=["order_id"]
    ).keys


def lookup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the surrogate key of each courier id in staged deliveries; unmatched couriers share a null key."""
    warehouse = Warehouse(spark, data_dir)
    courier_counts = (
        warehouse.read(STG_DELIVERIES)
        .groupBy("courier_id")
        .agg(expr("count(*) AS staged_rows"))
    )
    return with_surrogate_keys(warehouse, courier_counts, [COURIERS])


def resolve_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each staged row's order, delivery and courier surrogate keys in the current dimensions."""
    warehouse = Warehouse(spark, data_dir)
    ids = warehouse.read(STG_DELIVERIES).select(
        "id", *(dimension.staged_id for dimension in DIMENSIONS)
    )
    return with_surrogate_keys(warehouse, ids, DIMENSIONS).select(
        "id", *(dimension.key for dimension in DIMENSIONS)
    )


def aggregate_fact_grain(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Aggregate the pending fact batch by order, with the distinct record count, amounts and a conflict flag."""
    orders = merge_orders(
        deduplicate_records(
            read_pending_rows(Warehouse(spark, data_dir), LOAD_FACTS, run_date)
        )
    )
    return orders.select("order_id", "records", "conflicting", "tip_sum", "total_sum")


def filter_trailing_months(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the open-month facts used to compute the ledger for ``run_date``."""
    return ledger.read_open_facts(Warehouse(spark, data_dir), run_date)


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ledger's input columns from facts with a non-null ``order_ts``."""
    facts = ledger.add_settlement_month(Warehouse(spark, data_dir).read(FCT_DELIVERIES))
    return facts.selectExpr(
        "order_id_dwh",
        "courier_id_dwh AS courier_id",
        *MONTH,
        "rate",
        "total_sum",
        "tip_sum",
    )


def attach_courier_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join courier names to the facts; facts without a matching courier get a null name."""
    warehouse = Warehouse(spark, data_dir)
    names = warehouse.read(DM_COURIERS).selectExpr(
        "courier_id_dwh", "name AS courier_name"
    )
    return lookup_join(
        warehouse.read(FCT_DELIVERIES).select("courier_id_dwh", "order_id_dwh"),
        names,
        ["courier_id_dwh"],
    )


def settlement_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders in each settlement month, and how many were delivered in a different month."""
    facts = ledger.add_settlement_month(Warehouse(spark, data_dir).read(FCT_DELIVERIES))
    is_cross_month = times.month_start("delivery_ts") != times.month_start("order_ts")
    return facts.groupBy(*MONTH).agg(
        expr("count(*) AS orders_count"),
        count_if(is_cross_month).alias("delivered_in_other_month"),
    )


def aggregate_courier_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order count, amount, average rating and tips per courier and month over the full history."""
    return ledger.aggregate_monthly_totals(
        Warehouse(spark, data_dir).read(FCT_DELIVERIES)
    )


def processing_fee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the company's unrounded order processing fee for each courier-month."""
    fee = STANDARD_TARIFF.processing_fee("orders_total_sum").alias(
        "order_processing_fee"
    )
    fees = aggregate_courier_month(spark, data_dir).select(
        *COURIER_MONTH, "orders_total_sum", fee
    )
    return cast_columns(
        fees, order_processing_fee=LEDGER_VALUE_COLUMNS["order_processing_fee"]
    )


def tiered_payout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating band and resulting payout for each courier-month."""
    payouts = ledger.add_payout_and_reward(aggregate_courier_month(spark, data_dir))
    band = STANDARD_TARIFF.band("rate_avg").alias("band")
    return cast_columns(
        payouts.select(*COURIER_MONTH, "rate_avg", band, "payout"), payout=MONEY
    )


def courier_reward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each courier-month's reward with its payout and tip components."""
    payouts = ledger.add_payout_and_reward(aggregate_courier_month(spark, data_dir))
    return cast_columns(
        payouts.select(*COURIER_MONTH, "payout", "tips_sum", "reward"),
        payout=MONEY,
        reward=MONEY,
    )


def filter_settlement_period(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the published ledger rows that the run for ``run_date`` will replace."""
    return Warehouse(spark, data_dir).read(
        COURIER_LEDGER, ledger.get_open_periods(run_date)
    )


def scalar_subquery_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return published rows for months after the fact table's latest order. These rows have no underlying facts."""
    warehouse = Warehouse(spark, data_dir)
    max_period = (
        warehouse.read(FCT_DELIVERIES)
        .selectExpr(f"nvl(max({FCT_DELIVERIES.period}), 0)")
        .scalar()
    )
    return warehouse.read(COURIER_LEDGER).where(
        expr(COURIER_LEDGER.period) > max_period
    )


def period_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the fact table's order count and amount by month, formatted as 'YYYY-MM'."""
    facts = Warehouse(spark, data_dir).read(FCT_DELIVERIES)
    return facts.groupBy(times.format_year_month("order_ts").alias("period_label")).agg(
        expr("count(*) AS orders_count"), expr("sum(total_sum) AS orders_total_sum")
    )


def upsert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all recomputed months into the mart and read it back; existing rows, even duplicates, keep their ids."""
    warehouse = Warehouse.scratch(spark, copy_of=data_dir)
    recomputed = ledger.build_ledger(
        warehouse.read(FCT_DELIVERIES), warehouse.read(DM_COURIERS)
    )
    changes = upsert_table(warehouse, COURIER_LEDGER, recomputed, LEDGER_GRAIN)
    return warehouse.read(COURIER_LEDGER).join(changes, "id")
