"""Approximate aggregates from mergeable sketches, for queries where an exact result would shuffle every value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from tallyroute.functions.times import format_year_month
from tallyroute.plans.ledger import MONTH, add_settlement_month
from tallyroute.schemas import TableSpec

# 2^14 HyperLogLog (HLL) registers: at most 16 KB per sketch, and a standard error of 0.8%.
SKETCH_BITS = 14
# The rank error of an approximate quantile is at most the row count divided by this value.
QUANTILE_ACCURACY = 2_000

DAILY_ADDRESSES = TableSpec(
    "cdm",
    "daily_addresses",
    {"order_date": "date", "orders_count": "bigint", "addresses": "binary"},
    ("order_date",),
)
KNOWN_ORDERS = TableSpec(
    "ops",
    "known_orders",
    {"word": "bigint", "bits": "bigint", "words": "bigint"},
    ("word",),
)


def _build_hll_sketch(column: str, alias: str) -> Column:
    # Hash the values first because the sketch ignores empty strings.
    return expr(
        f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {SKETCH_BITS}) AS {alias}"
    )


def estimate_monthly_distinct_counts(staged: DataFrame) -> DataFrame:
    """Count rows and estimate distinct orders, couriers and addresses, per month and overall ('all')."""
    metrics = {
        "distinct_orders": "order_id",
        "distinct_couriers": "courier_id",
        "distinct_addresses": "address",
    }
    monthly_sketches = (
        staged.where("order_ts IS NOT NULL")
        .groupBy(format_year_month("order_ts").alias("period_label"))
        .agg(
            expr("count(*) AS staged_rows"),
            *(_build_hll_sketch(column, name) for name, column in metrics.items()),
        )
    )
    # Each month's sketches are also merged into 'all'. The placeholder guarantees that row for empty input.
    placeholder = staged.sparkSession.sql(
        "SELECT 'all' AS period_label, 0L AS staged_rows"
    )
    estimates = (
        expr(f"hll_sketch_estimate(hll_union_agg({name})) AS {name}")
        for name in metrics
    )
    return (
        monthly_sketches.withColumn(
            "period_label", expr("explode(array(period_label, 'all'))")
        )
        .unionByName(placeholder, allowMissingColumns=True)
        .groupBy("period_label")
        .agg(expr("sum(staged_rows) AS staged_rows"), *estimates)
    )


def build_daily_address_sketches(facts: DataFrame) -> DataFrame:
    """Return one row per order date with its order count and an HLL sketch of delivery addresses."""
    return (
        facts.where("order_ts IS NOT NULL AND address IS NOT NULL")
        .groupBy(expr("date(order_ts) AS order_date"))
        .agg(
            expr("count(*) AS orders_count"), _build_hll_sketch("address", "addresses")
        )
    )


def estimate_rolling_distinct_addresses(
    daily_sketches: DataFrame, window_days: Sequence[int] = (7, 28)
) -> DataFrame:
    """Estimate distinct addresses over trailing windows, using only the daily sketches."""
    estimates = (
        expr(
            f"hll_sketch_estimate(hll_union_agg(addresses) FILTER (WHERE age < {days})) AS addresses_{days}d"
        )
        for days in window_days
    )
    return (
        daily_sketches.selectExpr(
            "*", f"explode(sequence(0, {max(window_days) - 1})) AS age"
        )
        .groupBy(expr("date_add(order_date, age) AS order_date"))
        .agg(
            expr("sum(orders_count) FILTER (WHERE age = 0) AS orders_count"), *estimates
        )
        .where("orders_count IS NOT NULL")
    )


def estimate_amount_quantiles(
    facts: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate order amount percentiles per month. Results are observed amounts, not interpolated values."""
    quantiles_sql = ", ".join(str(percentile / 100) for percentile in percentiles)
    return (
        add_settlement_month(facts.where("total_sum IS NOT NULL"))
        .groupBy(*MONTH)
        .agg(
            expr("count(*) AS orders_count"),
            expr(
                f"percentile_approx(total_sum, array({quantiles_sql}), {QUANTILE_ACCURACY}) AS amounts"
            ),
        )
        .selectExpr("*", "posexplode(amounts) AS (place, amount)")
        .selectExpr(
            *MONTH,
            f"array({', '.join(map(str, percentiles))})[place] AS pct",
            "orders_count",
            "amount",
        )
    )


def find_busiest_couriers(staged: DataFrame, min_percent: int = 1) -> DataFrame:
    """Find courier accounts with at least ``min_percent`` of a month's staged rows.

    The counts are exact: partial aggregation already produces one counter per task, month and courier,
    which is cheaper than a sketch plus a second pass to identify the heavy hitters.
    """
    deliveries = add_settlement_month(staged.where("courier_id IS NOT NULL"))
    courier_counts = deliveries.groupBy(*MONTH, "courier_id").count()
    # Small enough to broadcast: one row per calendar month.
    monthly_totals = broadcast(
        deliveries.groupBy(*MONTH).agg(expr("count(*) AS month_rows"))
    )
    return (
        courier_counts.join(monthly_totals, list(MONTH))
        .where(f"count * 100 >= month_rows * {min_percent}")
        .selectExpr(*MONTH, "courier_id", "month_rows", "count AS estimated_rows")
    )
