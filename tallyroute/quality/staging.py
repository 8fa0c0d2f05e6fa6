"""Profiling of staged deliveries: data quality per load and order arrival delays."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyroute.functions.times import month_start
from tallyroute.schemas import DELIVERY_RECORD

# SQL predicates that flag data quality defects in a staged row, keyed by output column.
DEFECT_CONDITIONS = {
    "missing_keys": "order_id IS NULL OR delivery_id IS NULL OR courier_id IS NULL",
    "unrated": "rate IS NULL",
    "odd_rates": "rate NOT BETWEEN 1 AND 5",
    "negative_money": "order_sum < 0 OR tip_sum < 0",
    "reversed_times": "delivery_ts < order_ts",
}


def profile_loads(staged_df: DataFrame) -> DataFrame:
    """Count rows, distinct orders, duplicates of earlier rows and rows with each defect per load date.

    The duplicate count is a date's row count minus the records first seen on that date, so duplicates
    only need to be aggregated, never ranked with a window function.
    """
    defect_aggs = (
        expr(f"count_if({condition}) AS {name}")
        for name, condition in DEFECT_CONDITIONS.items()
    )
    row_counts_df = staged_df.groupBy("load_date").agg(
        expr("count(*) AS staged_rows"), *defect_aggs
    )
    order_counts_df = staged_df.groupBy("load_date").agg(
        expr("count(DISTINCT order_id) AS distinct_orders")
    )
    first_seen_counts_df = (
        staged_df.groupBy(*DELIVERY_RECORD)
        .agg(expr("min_by(load_date, id) AS load_date"))
        .groupBy("load_date")
        .agg(expr("count(*) AS originals"))
    )
    return (
        row_counts_df.join(order_counts_df, "load_date")
        .join(first_seen_counts_df, "load_date", "left")
        .selectExpr(
            "load_date",
            "staged_rows",
            "distinct_orders",
            "staged_rows - nvl(originals, 0) AS repeated_rows",
            *DEFECT_CONDITIONS,
        )
    )


def compute_arrival_delays(staged_df: DataFrame) -> DataFrame:
    """Aggregate orders by order month and days until first staged, with the cumulative share within each month."""
    first_arrivals_df = (
        staged_df.where("order_id IS NOT NULL AND order_ts IS NOT NULL")
        .groupBy("order_id")
        .agg(
            *(
                expr(f"min_by({name}, id) AS {name}")
                for name in ("order_ts", "load_date", "order_sum")
            )
        )
    )
    delays_df = first_arrivals_df.groupBy(
        month_start("order_ts").alias("order_month"),
        expr("datediff(load_date, date(order_ts)) AS delay_days"),
    ).agg(expr("count(*) AS orders_count"), expr("sum(order_sum) AS orders_sum"))
    month_window = Window.partitionBy("order_month")
    order_count = F.sum("orders_count")
    return delays_df.withColumn(
        "arrived_share",
        order_count.over(month_window.orderBy("delay_days"))
        / order_count.over(month_window),
    )
