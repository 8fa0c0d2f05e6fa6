"""Exports for downstream consumers: a replayable feed, courier statements and a denormalized reporting table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit

from tallyroute.functions.casts import cast_columns
from tallyroute.functions.times import format_year_month
from tallyroute.functions.values import JSON_OPTIONS
from tallyroute.operators.joins import HotKeys, lookup_join
from tallyroute.operators.numbering import number_rows
from tallyroute.operators.paging import SortKey
from tallyroute.operators.windows import SlicedWindow, running_sum
from tallyroute.plans.dimensions import DELIVERIES, ORDERS, read_key_map
from tallyroute.plans.ledger import COURIER_MONTH, add_settlement_month
from tallyroute.schemas import (
    DELIVERY_RECORD,
    DM_COURIERS,
    FACT_VALUES,
    FCT_DELIVERIES,
    MONEY,
    MONEY_TOTAL,
    TIME,
    TableSpec,
    month_partition_expr,
)
from tallyroute.sources.feeds import DELIVERY_FEED
from tallyroute.sources.paged_feed import PAGE_SIZE
from tallyroute.warehouse.layers import Warehouse

_FEED_RECORD = ", ".join(
    f"{field.name}: {DELIVERY_RECORD[field.column]}" for field in DELIVERY_FEED.fields
)
FEED_PAGE_SCHEMA = f"page_offset bigint, records array<struct<{_FEED_RECORD}>>"

STATEMENT_SCHEMA = f"""
    courier_id_dwh bigint, settlement_year int, settlement_month int, sheet_no int, courier_name string,
    lines array<struct<order_id: string, order_ts: {TIME}, rate: int, total_sum: {MONEY}, tip_sum: {MONEY}>>,
    sheet_sum {MONEY_TOTAL}, carried_sum {MONEY_TOTAL}"""

DELIVERY_DETAILS = TableSpec(
    "cdm",
    "delivery_details",
    {
        "order_id_dwh": "bigint",
        "order_id": "string",
        "delivery_id": "string",
        "courier_id": "string",
        "courier_name": "string",
        **FACT_VALUES,
        "period_label": "string",
    },
    ("order_id_dwh",),
    period=month_partition_expr("order_ts"),
)


def write_documents(df: DataFrame, path: str) -> None:
    """Write JSON Lines to a new directory, preserving nulls, microsecond timestamps and decimal precision."""
    df.write.options(**JSON_OPTIONS).json(path, mode="errorifexists")


def read_documents(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read JSON Lines from ``path``, failing on any record that does not match ``schema``."""
    return spark.read.schema(schema).json(path, mode="FAILFAST")


def get_feed_sort_keys(
    sort_column: str = "order_ts", direction: str = "asc"
) -> list[SortKey]:
    """Return deterministic sort keys for staged rows: ``sort_column`` with nulls last, then arrival order."""
    if direction not in ("asc", "desc"):
        raise ValueError(f"direction must be 'asc' or 'desc', not {direction!r}")
    return [SortKey(sort_column, descending=direction == "desc"), SortKey("id")]


def build_feed_pages(staged_df: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Paginate all staged deliveries in feed order into ``records`` arrays that use the feed's field names."""
    record_fields = ", ".join(
        f"{field.column} AS {field.name}" for field in DELIVERY_FEED.fields
    )
    sorted_df = staged_df.select("id", *DELIVERY_RECORD).orderBy(
        *(key.order() for key in get_feed_sort_keys())
    )
    numbered_df = number_rows(sorted_df, "position")
    return numbered_df.groupBy(
        expr(f"position - position % {page_size} AS page_offset")
    ).agg(
        expr(
            f"sort_array(collect_list(struct(position, struct({record_fields}) AS record))).record AS records"
        )
    )


def build_statement_sheets(
    warehouse: Warehouse, facts_df: DataFrame, sheet_lines: int = 50
) -> DataFrame:
    """Paginate each known courier's monthly orders chronologically into statement sheets with a running total."""
    orders_df = (
        add_settlement_month(facts_df.where("courier_id_dwh IS NOT NULL"))
        .select(
            *COURIER_MONTH, "order_id_dwh", "order_ts", "rate", "total_sum", "tip_sum"
        )
        .join(read_key_map(warehouse, ORDERS), "order_id_dwh", "left")
    )
    lines_df = SlicedWindow(COURIER_MONTH, ["order_ts", "order_id_dwh"]).compute(
        orders_df, line_no=running_sum("1"), carried=running_sum("total_sum")
    )
    line_expr = "struct(order_id, order_ts, rate, total_sum, tip_sum) AS line"
    sheets_df = lines_df.groupBy(
        *COURIER_MONTH, expr(f"(line_no - 1) DIV {sheet_lines} + 1 AS sheet_no")
    ).agg(
        expr(f"sort_array(collect_list(struct(line_no, {line_expr}))).line AS lines"),
        expr("nvl(sum(total_sum), 0) AS sheet_sum"),
        expr("max_by(carried, line_no) AS carried_sum"),
    )
    couriers_df = warehouse.read(DM_COURIERS).selectExpr(
        "courier_id_dwh", "name AS courier_name"
    )
    enriched_df = lookup_join(
        sheets_df, couriers_df, ["courier_id_dwh"], "inner", hot_keys=HotKeys(facts_df)
    )
    return cast_columns(enriched_df, sheet_no="int", carried_sum=MONEY_TOTAL)


def build_delivery_details(warehouse: Warehouse) -> DataFrame:
    """Enrich every fact row with source IDs, courier name and month label. Unmatched dimension keys yield nulls."""
    facts_df = warehouse.read(FCT_DELIVERIES)
    couriers_df = warehouse.read(DM_COURIERS).toDF(
        "courier_id_dwh", "courier_id", "courier_name"
    )
    enriched_df = lookup_join(facts_df, couriers_df, ["courier_id_dwh"])
    return (
        lookup_join(
            enriched_df,
            read_key_map(warehouse, DELIVERIES),
            ["delivery_id_dwh"],
            hot_keys=HotKeys(facts_df),
        )
        .join(read_key_map(warehouse, ORDERS), "order_id_dwh", "left")
        .withColumn(
            "period_label", coalesce(format_year_month("order_ts"), lit("unknown"))
        )
    )
