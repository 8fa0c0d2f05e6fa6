"""Reports and exports as named queries over a data directory. Exports are written to the scratch directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyroute.operators.bloom import build_bloom_filter, probe_bloom_filter
from tallyroute.operators.paging import get_page
from tallyroute.plans.ledger import COURIER_MONTH, read_open_facts
from tallyroute.reports import couriers, exports, networks, settlement, sketches
from tallyroute.runtime import scratch_path
from tallyroute.schemas import (
    COURIER_LEDGER,
    DM_COURIERS,
    DM_ORDERS,
    FCT_DELIVERIES,
    MONEY_TOTAL,
    STG_DELIVERIES,
)
from tallyroute.warehouse.layers import DEFAULT_RUN_DATE, Warehouse


def _read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).read(FCT_DELIVERIES)


def _read_staged_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).read(STG_DELIVERIES)


def daily_payout_accrual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each courier's month-to-date reward for every working day, as a daily run would report it."""
    return settlement.compute_daily_accrual(_read_facts(spark, data_dir))


def courier_year_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly rewards with their year-to-date total and the previous month's reward."""
    return settlement.compute_year_to_date(_read_facts(spark, data_dir))


def settlement_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the company's fees and payouts by rating band, month and year, with a grand total."""
    return settlement.roll_up_fees_and_payouts(_read_facts(spark, data_dir))


def rating_band_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month-over-month courier transitions between payout bands."""
    return settlement.count_band_transitions(_read_facts(spark, data_dir))


def top_couriers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest rewards of each month for review before payment."""
    warehouse = Warehouse(spark, data_dir)
    return settlement.rank_top_paid_couriers(
        warehouse.read(FCT_DELIVERIES), warehouse.read(DM_COURIERS)
    )


def restate_published_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile published rewards with rewards recomputed from the current fact table."""
    warehouse = Warehouse(spark, data_dir)
    return settlement.compute_restatement(
        warehouse.read(FCT_DELIVERIES), warehouse.read(COURIER_LEDGER)
    )


def late_order_adjustments(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute back pay for skipped late-arriving orders, including band changes, without loading them."""
    return settlement.compute_back_pay(Warehouse(spark, data_dir), run_date)


def ledger_per_order_floor(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute payouts for the open months as if the minimum pay applied per order instead of per month."""
    return settlement.compare_payout_floors(
        read_open_facts(Warehouse(spark, data_dir), run_date)
    )


def allocate_payout_to_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each monthly payout across its orders. Allocations sum to the payout, exact to the cent."""
    return settlement.cost_per_order(_read_facts(spark, data_dir))


def sample_orders_for_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of three orders per courier-month for manual payout audits."""
    return settlement.draw_audit_sample(_read_facts(spark, data_dir))


def rolling_courier_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its courier's mean rating over the trailing 30 days."""
    return couriers.compute_rolling_rating(_read_facts(spark, data_dir))


def delivery_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median, p90, p99 and maximum delivery time per courier and month."""
    return couriers.compute_duration_percentiles(_read_facts(spark, data_dir))


def courier_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute busy time and peak concurrent orders per courier and day. High peaks indicate shared accounts."""
    return couriers.compute_daily_workload(_read_facts(spark, data_dir))


def courier_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and delivery volume over time for each monthly cohort of new couriers."""
    return couriers.compute_retention_cohorts(_read_facts(spark, data_dir))


def unusual_order_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order amounts that are outliers for their courier and could distort a payout."""
    return couriers.find_amount_outliers(_read_facts(spark, data_dir))


def linked_order_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group orders linked by shared or reassigned deliveries, so their conflicts can be reviewed together."""
    return networks.find_connected_orders(_read_staged_deliveries(spark, data_dir))


def courier_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group couriers connected by the addresses that they serve regularly."""
    return networks.find_territories(_read_facts(spark, data_dir))


def sorted_page(
    spark: SparkSession,
    data_dir: str,
    sort_field: str = "order_ts",
    direction: str = "asc",
    offset: int = 500,
    limit: int = 50,
) -> DataFrame:
    """Return one page of staged deliveries. Consecutive pages have no overlaps or gaps."""
    output_columns = ("id", "order_id", "order_ts", "courier_id")
    staged = _read_staged_deliveries(spark, data_dir).select(
        *dict.fromkeys((*output_columns, sort_field))
    )
    page = get_page(
        staged,
        exports.get_feed_sort_keys(sort_field, direction),
        offset,
        limit,
        "feed_position",
    )
    return page.select("feed_position", *output_columns)


def export_feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export staging as ordered JSON pages for another warehouse to replay, and return a summary per page."""
    output_dir = scratch_path(spark, "feed-pages")
    exports.write_documents(
        exports.build_feed_pages(_read_staged_deliveries(spark, data_dir)), output_dir
    )
    sum_lambda = f"(total, amount) -> CAST(nvl(total, 0) + amount AS {MONEY_TOTAL})"
    return exports.read_documents(
        spark, output_dir, exports.FEED_PAGE_SCHEMA
    ).selectExpr(
        "page_offset",
        "size(records) AS records",
        "records[0].order_id AS first_order_id",
        "element_at(records, -1).order_id AS last_order_id",
        "element_at(records, -1).order_ts AS last_order_ts",
        f"aggregate(array_compact(records.sum), CAST(NULL AS {MONEY_TOTAL}), {sum_lambda}) AS page_sum",
    )


def export_courier_statements(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Export the orders of the open ledger months as JSON statement sheets, and return a summary per sheet."""
    warehouse = Warehouse(spark, data_dir)
    output_dir = scratch_path(spark, "statements")
    exports.write_documents(
        exports.build_statement_sheets(warehouse, read_open_facts(warehouse, run_date)),
        output_dir,
    )
    return exports.read_documents(
        spark, output_dir, exports.STATEMENT_SCHEMA
    ).selectExpr(
        *COURIER_MONTH,
        "sheet_no",
        "courier_name",
        "size(lines) AS line_count",
        "lines[0].order_id AS first_order_id",
        "sheet_sum",
        "carried_sum",
    )


def export_delivery_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema as one denormalized table with source ids and courier names, for reporting tools."""
    warehouse = Warehouse.scratch(spark, copy_of=data_dir)
    return (
        warehouse.table(exports.DELIVERY_DETAILS)
        .replace(exports.build_delivery_details(warehouse))
        .rows
    )


def approx_monthly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders, couriers and addresses per month directly from raw staging data."""
    return sketches.estimate_monthly_distinct_counts(
        _read_staged_deliveries(spark, data_dir)
    )


def approx_rolling_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily address sketches and use them to estimate distinct addresses over the trailing 7 and 28 days."""
    warehouse = Warehouse.scratch(spark, copy_of=data_dir)
    daily = sketches.build_daily_address_sketches(warehouse.read(FCT_DELIVERIES))
    return sketches.estimate_rolling_distinct_addresses(
        warehouse.table(sketches.DAILY_ADDRESSES).replace(daily).rows
    )


def approx_order_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles of order amounts for comparison with the payout floors."""
    return sketches.estimate_amount_quantiles(_read_facts(spark, data_dir))


def approx_busiest_couriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find courier accounts with at least 1% of a month's feed records."""
    return sketches.find_busiest_couriers(_read_staged_deliveries(spark, data_dir))


def screen_known_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a Bloom filter of the order dimension, and flag staged orders that may already exist in it."""
    warehouse = Warehouse.scratch(spark, copy_of=data_dir)
    bloom_filter = build_bloom_filter(warehouse.read(DM_ORDERS), "order_id_source")
    stored_filter = warehouse.table(sketches.KNOWN_ORDERS).replace(bloom_filter).rows
    staged = warehouse.read(STG_DELIVERIES).where("order_id IS NOT NULL")
    orders = staged.groupBy("order_id").agg(expr("count(*) AS staged_rows"))
    return probe_bloom_filter(orders, "order_id", stored_filter, "maybe_known")
