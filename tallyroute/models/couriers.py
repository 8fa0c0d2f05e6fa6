"""Courier churn prediction and segmentation."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lag, lead, lit

from tallyroute.functions.times import month_start
from tallyroute.models.fitting import feature_vector, fit_logistic_regression
from tallyroute.runtime import materialize, materialize_with_metrics, run_concurrently

_CHURN_FEATURES = (
    "ln(orders)",
    "ln(1 + idle_days)",
    # Expected number of orders missed during the idle days, at the courier's daily order rate.
    "ln(1 + orders / active_days * idle_days)",
    "is_first_month",
)
_SEGMENT_FEATURES = {
    "volume": "ln(orders_count)",
    "rating": "rate_avg",
    "size": "amount_avg",
}


def predict_churn_risk(facts: DataFrame, month: date) -> DataFrame:
    """Predict the probability that each courier active in ``month`` has no orders in the following month.

    The model is trained on earlier months, whose outcomes were known by the end of ``month``. The returned
    ``churned`` is the actual outcome, as far as the fact table records it, and is not used in the prediction.
    """
    scored_month = f"DATE'{month.replace(day=1)}'"
    courier_window = Window.partitionBy("courier_id_dwh").orderBy("month")
    monthly_activity = materialize(
        facts.where(
            f"courier_id_dwh IS NOT NULL AND order_ts < CAST(add_months({scored_month}, 2) AS timestamp_ntz)"
        )
        .groupBy("courier_id_dwh", month_start("order_ts").alias("month"))
        .agg(
            expr("count(*) AS orders"),
            expr("date(min(order_ts)) AS first"),
            expr("date(max(order_ts)) AS last"),
        )
        .withColumns(
            {
                "month_before": lag("month").over(courier_window),
                "month_after": lead("month").over(courier_window),
            }
        )
        .selectExpr(
            "courier_id_dwh",
            "month",
            "orders",
            "datediff(last_day(month), last) AS idle_days",
            "datediff(last, if(month_before IS NULL, first, month)) + 1 AS active_days",
            "month_before IS NULL AS is_first_month",
            "NOT (month_after <=> add_months(month, 1)) AS churned",
        )
    )
    probability = fit_logistic_regression(
        monthly_activity.where(f"month < {scored_month}"), _CHURN_FEATURES, "churned"
    )
    return monthly_activity.where(f"month = {scored_month}").select(
        "courier_id_dwh", "orders", "churned", probability.alias("churn_probability")
    )


def segments(
    facts: DataFrame, num_clusters: int = 4, seeds: Sequence[int] = (0, 1, 2)
) -> DataFrame:
    """Cluster couriers with k-means on standardised log order count, mean rating and mean order amount.

    A poor initialization can waste centroids on a few couriers with huge orders, so the lowest-cost run is used.
    """
    profiles = (
        facts.where("courier_id_dwh IS NOT NULL")
        .groupBy("courier_id_dwh")
        .agg(
            expr("count(*) AS orders_count"),
            expr("avg(rate) AS rate_avg"),
            expr("try_divide(double(sum(total_sum)), count(total_sum)) AS amount_avg"),
        )
        .where("rate_avg IS NOT NULL AND amount_avg IS NOT NULL")
    )
    stat_exprs = {
        f"{name}_{stat}": f"{stat}({feature})"
        for name, feature in _SEGMENT_FEATURES.items()
        for stat in ("avg", "stddev_pop")
    }
    profiles, stats = materialize_with_metrics(profiles, **stat_exprs)
    scaled_features = [
        f"({feature} - {stats[f'{name}_avg']!r}D) / {stats[f'{name}_stddev_pop']!r}D"
        for name, feature in _SEGMENT_FEATURES.items()
        if stats[f"{name}_stddev_pop"]
    ]
    if not scaled_features:
        return profiles.withColumn("segment", lit(0))
    features_df = profiles.select("*", feature_vector(scaled_features))
    fit_jobs = (
        partial(
            KMeans(k=num_clusters, seed=seed, tol=0.05, predictionCol="segment").fit,
            features_df,
        )
        for seed in seeds
    )
    best_model = min(
        run_concurrently(facts.sparkSession, *fit_jobs),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(features_df).drop("features")
