"""Courier performance reports: rolling ratings, delivery times, workload, retention and order amount outliers.

A fleet can share one account, which skews the courier key, so no report shuffles all of a courier's
orders to a single task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyroute.functions.times import micros_between, month_start, seconds_between
from tallyroute.operators.joins import lookup_join
from tallyroute.operators.quantiles import exact_percentiles
from tallyroute.operators.windows import SlicedWindow, running_sum
from tallyroute.plans.ledger import COURIER_MONTH, add_settlement_month
from tallyroute.runtime import materialize

_COURIER_KEY = ["courier_id_dwh"]


def compute_rolling_rating(facts_df: DataFrame, window_days: int = 30) -> DataFrame:
    """For each order, compute its courier's order count and mean rating over the trailing ``window_days`` days.

    Each order emits a window entry, a query and a window exit event, and running sums over these events
    give the window aggregates. Query events sort last, so orders with the same timestamp are included.
    """
    events_df = facts_df.where(
        "courier_id_dwh IS NOT NULL AND order_ts IS NOT NULL"
    ).selectExpr(
        "courier_id_dwh",
        "order_id_dwh",
        "rate",
        f"""stack(3, order_ts, false, 1,
                     order_ts, true, 0,
                     order_ts + INTERVAL {window_days} DAYS, false, -1) AS (moment, is_look, step)""",
    )
    running_totals_df = SlicedWindow(
        _COURIER_KEY, ["moment", "is_look", "order_id_dwh"]
    ).compute(
        events_df,
        orders=running_sum("step"),
        rated=running_sum("if(rate IS NULL, 0, step)"),
        stars=running_sum("bigint(rate) * step"),
    )
    return running_totals_df.where("is_look").selectExpr(
        "order_id_dwh",
        "courier_id_dwh",
        "moment AS order_ts",
        f"orders AS orders_{window_days}d",
        f"rated AS rated_{window_days}d",
        f"try_divide(stars, rated) AS rate_avg_{window_days}d",
    )


def compute_duration_percentiles(facts_df: DataFrame) -> DataFrame:
    """Compute exact percentiles of order-to-delivery time, in whole seconds, per courier and month."""
    duration_counts_df = (
        add_settlement_month(facts_df.where("delivery_ts > order_ts"))
        .groupBy(
            *COURIER_MONTH, seconds_between("order_ts", "delivery_ts").alias("seconds")
        )
        .count()
    )
    percentiles = {
        "p50_seconds": 50,
        "p90_seconds": 90,
        "p99_seconds": 99,
        "max_seconds": 100,
    }
    return exact_percentiles(
        duration_counts_df, COURIER_MONTH, "seconds", percentiles
    ).withColumnRenamed("count", "deliveries")


def compute_daily_workload(facts_df: DataFrame) -> DataFrame:
    """Compute busy time (at least one open order) and peak concurrent orders per courier and order date.

    Uses a sweep line over open and close events, with close events first on ties. Busy time is the sum
    of the busy intervals' end times minus the sum of their start times.
    """
    group_keys = ["courier_id_dwh", "order_date"]
    events_df = facts_df.where(
        "courier_id_dwh IS NOT NULL AND delivery_ts > order_ts"
    ).selectExpr(
        "courier_id_dwh",
        "date(order_ts) AS order_date",
        "order_id_dwh",
        "stack(2, order_ts, 1, delivery_ts, -1) AS (moment, step)",
    )
    open_counts_df = SlicedWindow(
        group_keys, ["moment", "step", "order_id_dwh"]
    ).compute(events_df, open=running_sum("step"))
    boundary_expr = (
        "CASE WHEN open = 0 THEN micros WHEN open = 1 AND step = 1 THEN -micros END"
    )
    return (
        open_counts_df.withColumn(
            "micros", micros_between("CAST(order_date AS timestamp_ntz)", "moment")
        )
        .groupBy(*group_keys)
        .agg(
            expr("count_if(step = 1) AS orders_count"),
            expr(f"sum({boundary_expr}) DIV 1000000 AS busy_seconds"),
            expr("max(open) AS peak_open"),
        )
    )


def compute_retention_cohorts(facts_df: DataFrame) -> DataFrame:
    """Group couriers into cohorts by the month of their first order and compute monthly retention."""
    activity_df = (
        facts_df.where("courier_id_dwh IS NOT NULL AND order_ts IS NOT NULL")
        .groupBy("courier_id_dwh", month_start("order_ts").alias("month"))
        .count()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("courier_id_dwh"))
        )
        .groupBy(
            "cohort_month",
            expr("int(months_between(month, cohort_month)) AS months_since"),
        )
        .agg(expr("count(*) AS active_couriers"), expr("sum(count) AS orders_count"))
    )
    # Every courier is active in their cohort's first month, so the maximum active count is the cohort size.
    cohorts_df = activity_df.withColumn(
        "cohort_size", F.max("active_couriers").over(Window.partitionBy("cohort_month"))
    )
    return cohorts_df.selectExpr(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_couriers",
        "orders_count",
        "active_couriers / cohort_size AS retention",
    )


def find_amount_outliers(
    facts_df: DataFrame, mad_threshold: int = 10, min_orders: int = 10
) -> DataFrame:
    """Return orders more than ``mad_threshold`` median absolute deviations (MAD) from their courier's median amount."""
    orders_df = facts_df.where(
        "courier_id_dwh IS NOT NULL AND total_sum IS NOT NULL"
    ).select("order_id_dwh", "courier_id_dwh", "total_sum")
    medians_df = materialize(
        exact_percentiles(
            orders_df.groupBy(*_COURIER_KEY, "total_sum").count(),
            _COURIER_KEY,
            "total_sum",
            {"median_sum": 50},
        )
        .where(f"count >= {min_orders}")
        .drop("count")
    )
    deviations_df = lookup_join(
        orders_df, medians_df, _COURIER_KEY, "inner"
    ).selectExpr("*", "abs(total_sum - median_sum) AS distance")
    mad_df = exact_percentiles(
        deviations_df.groupBy(*_COURIER_KEY, "distance").count(),
        _COURIER_KEY,
        "distance",
        {"median_deviation": 50},
    )
    return (
        lookup_join(deviations_df, materialize(mad_df), _COURIER_KEY, "inner")
        .where(f"distance > {mad_threshold} * median_deviation")
        .select(
            "order_id_dwh",
            "courier_id_dwh",
            "total_sum",
            "median_sum",
            "median_deviation",
        )
    )
