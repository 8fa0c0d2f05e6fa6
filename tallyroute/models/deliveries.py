"""Per-delivery predictions. Models are trained on orders before a cutoff and score the remaining orders."""

import math
from datetime import datetime

from pyspark.sql import DataFrame

from tallyroute.functions.times import micros_between, timestamp_literal
from tallyroute.models.fitting import (
    target_encode,
    fit_logistic_regression,
    fit_regression,
)
from tallyroute.runtime import materialize

# Longer durations are treated as data errors.
MAX_DURATION_MINUTES = 240
# Fallback prediction when there is no training data.
DEFAULT_DURATION_MINUTES = 30

_VALID_DURATION_CONDITION = f"minutes > 0 AND minutes <= {MAX_DURATION_MINUTES}"
_ADDRESS_HASH_EXPR = "xxhash64(trim(address)) AS place"
_AMOUNT_FEATURES = ("if(total_sum > 0, ln(total_sum), 0)", "(total_sum > 0) IS TRUE")


def _with_duration_minutes(facts: DataFrame) -> DataFrame:
    return facts.withColumn(
        "minutes", micros_between("order_ts", "delivery_ts") / 60_000_000
    )


def delivery_minutes(facts: DataFrame, cutoff: datetime) -> DataFrame:
    """Return actual and predicted minutes for deliveries with a valid duration ordered at or after ``cutoff``.

    Courier, district, address, hour of day and order amount have multiplicative effects on the duration, so the
    model is log-linear.
    """
    categorical_cols = ("courier_id_dwh", "district", "place", "hour")
    valid_deliveries = _with_duration_minutes(facts).where(_VALID_DURATION_CONDITION)
    examples = valid_deliveries.selectExpr(
        "order_id_dwh",
        "courier_id_dwh",
        "total_sum",
        "minutes",
        "hour(order_ts) AS hour",
        "xxhash64(trim(substring_index(address, ',', 1))) AS district",
        _ADDRESS_HASH_EXPR,
        f"if(order_ts < {timestamp_literal(cutoff)}, ln(minutes), NULL) AS log_minutes",
    )
    encoded = materialize(
        target_encode(examples, categorical_cols, "log_minutes", prior_weight=4)
    )
    features = [*(f"{column}_effect" for column in categorical_cols), *_AMOUNT_FEATURES]
    prediction = fit_regression(
        encoded, features, "log_minutes", default=math.log(DEFAULT_DURATION_MINUTES)
    )
    return (
        encoded.where("log_minutes IS NULL")
        .withColumn("estimate", prediction)
        .selectExpr(
            "order_id_dwh",
            "minutes AS actual_minutes",
            f"least(greatest(exp(estimate), 1), {MAX_DURATION_MINUTES}) AS predicted_minutes",
        )
    )


def low_rating_risk(facts: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the probability of a low rating (1 to 3) for each order at or after ``cutoff``, rated or not.

    Features are the courier's and the address's historical ratings, the delivery duration and the order amount.
    """
    categorical_cols = ("courier_id_dwh", "place")
    examples = _with_duration_minutes(facts.where("order_ts IS NOT NULL")).selectExpr(
        "order_id_dwh",
        "courier_id_dwh",
        "total_sum",
        "minutes",
        _ADDRESS_HASH_EXPR,
        f"order_ts >= {timestamp_literal(cutoff)} AS is_scored",
        "if(rate BETWEEN 1 AND 5, rate <= 3, NULL) AS is_low",
        f"if(rate BETWEEN 1 AND 5 AND order_ts < {timestamp_literal(cutoff)}, rate, NULL) AS known_rate",
    )
    encoded = materialize(
        target_encode(examples, categorical_cols, "known_rate", prior_weight=5)
    )
    features = [
        *(f"{column}_effect" for column in categorical_cols),
        f"if({_VALID_DURATION_CONDITION}, ln(minutes), 0)",
        f"({_VALID_DURATION_CONDITION}) IS TRUE",
        *_AMOUNT_FEATURES,
    ]
    probability = fit_logistic_regression(encoded, features, "(known_rate <= 3)")
    return encoded.where("is_scored").select(
        "order_id_dwh", "is_low", probability.alias("low_probability")
    )
