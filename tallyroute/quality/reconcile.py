"""Reconciliation checks between warehouse layers."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyroute.functions.times import timestamp_literal
from tallyroute.plans.dimensions import ORDERS, read_key_map
from tallyroute.plans.facts import deduplicate_records
from tallyroute.schemas import FCT_DELIVERIES, STG_DELIVERIES
from tallyroute.sources.feeds import COURIER_FEED
from tallyroute.sources.pages import extract_page_records, build_field_cast_exprs
from tallyroute.warehouse.cursors import LOAD_FACTS
from tallyroute.warehouse.layers import Warehouse


def find_unreconciled_orders(warehouse: Warehouse, run_date: date) -> DataFrame:
    """Return orders that differ between staging and the fact table.

    An order found only in staging is 'pending' if the next load will pick it up and 'lost' otherwise.
    Orders found only in the fact table are 'not_staged', and amount mismatches are 'amount_differs'.
    """
    cursor = timestamp_literal(warehouse.cursor(LOAD_FACTS, run_date))
    staged_df = (
        deduplicate_records(
            warehouse.read(STG_DELIVERIES).where("order_id IS NOT NULL")
        )
        .groupBy("order_id")
        .agg(
            expr("sum(order_sum) AS staged_sum"),
            expr(f"(max(order_ts) > {cursor}) IS TRUE AS is_pending"),
        )
    )
    facts_df = (
        warehouse.read(FCT_DELIVERIES)
        .join(read_key_map(warehouse, ORDERS), "order_id_dwh")
        .selectExpr("order_id", "order_id_dwh", "total_sum AS fact_sum")
    )
    status = """CASE WHEN is_pending IS NULL THEN 'not_staged'
                     WHEN order_id_dwh IS NULL THEN if(is_pending, 'pending', 'lost')
                     WHEN NOT (staged_sum <=> fact_sum) THEN 'amount_differs' END"""
    comparison_df = staged_df.join(facts_df, "order_id", "full").withColumn(
        "status", expr(status)
    )
    return comparison_df.where("status IS NOT NULL").select(
        "order_id", "status", "staged_sum", "fact_sum"
    )


def find_roster_differences(pages: DataFrame, couriers_df: DataFrame) -> DataFrame:
    """Return couriers found only in the feed or only in the dimension, or whose latest feed name differs."""
    feed_df = (
        extract_page_records(pages, COURIER_FEED)
        .selectExpr("page_id", "pos", *build_field_cast_exprs(COURIER_FEED))
        .where("courier_id IS NOT NULL")
        .groupBy("courier_id")
        .agg(
            expr("max_by(name, struct(page_id, pos)) AS feed_name"),
            expr("true AS is_listed"),
        )
    )
    dimension_df = couriers_df.where("courier_id_source IS NOT NULL").selectExpr(
        "courier_id_source AS courier_id", "courier_id_dwh", "name AS stored_name"
    )
    status = """CASE WHEN courier_id_dwh IS NULL THEN 'feed_only'
                     WHEN is_listed IS NULL THEN 'dimension_only'
                     WHEN NOT (feed_name <=> stored_name) THEN 'renamed' END"""
    comparison_df = feed_df.join(dimension_df, "courier_id", "full").withColumn(
        "status", expr(status)
    )
    return comparison_df.where("status IS NOT NULL").select(
        "courier_id", "status", "feed_name", "stored_name"
    )
