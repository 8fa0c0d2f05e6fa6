"""Feature encoding and model fitting shared by the prediction models.

Fitted linear models are returned as column expressions, so scoring is a plain projection in the JVM.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from tallyroute.operators.joins import HotKeys, lookup_join
from tallyroute.runtime import materialize_with_metrics

# Just enough regularization to keep constant or collinear features from breaking a fit.
L2_REG_PARAM = 1e-3
# Median regression: reweighting iterations after the initial fit, and the residual floor that caps the weights.
IRLS_ITERATIONS = 3
MIN_RESIDUAL = 0.1


def target_encode(
    df: DataFrame, categorical_cols: Sequence[str], target: str, prior_weight: float
) -> DataFrame:
    """Add ``<column>_effect`` per categorical column: the category's mean deviation from the global target mean.

    Only rows with a non-null ``target`` are used for training, and those are encoded leave-one-out. The
    effect is smoothed towards 0 as if ``prior_weight`` average rows were added, and is 0 for a null or unseen
    category. Encodings are joined rather than collected, since couriers or addresses may not fit on one machine.
    """
    df, metrics = materialize_with_metrics(df, mean=f"nvl(avg({target}), 0)")
    encoded = df = df.selectExpr("*", f"{target} - {metrics['mean']!r}D AS _excess")
    hot_keys = HotKeys(df)
    effect_sql = f"nvl((_total - nvl(_excess, 0)) / (_rows - nvl2(_excess, 1, 0) + {prior_weight}), 0)"
    for column in categorical_cols:
        labeled_groups = df.where("_excess IS NOT NULL").groupBy(column)
        category_stats = labeled_groups.agg(
            expr("sum(_excess) AS _total"), expr("count(*) AS _rows")
        )
        encoded = lookup_join(
            encoded, category_stats, [column], hot_keys=hot_keys
        ).selectExpr("* EXCEPT (_total, _rows)", f"{effect_sql} AS {column}_effect")
    return encoded.drop("_excess")


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble SQL expressions into an MLlib ``features`` vector column."""
    values = ", ".join(f"double({feature})" for feature in features)
    return array_to_vector(expr(f"array({values})")).alias("features")


def _linear_score_sql(
    features: Sequence[str], coefficients: Sequence[float], intercept: float
) -> str:
    terms = (
        f"{float(coefficient)!r}D * double({feature})"
        for coefficient, feature in zip(coefficients, features)
    )
    return " + ".join((f"{intercept!r}D", *terms))


def _get_constant_prediction(df: DataFrame, label: str, default: float) -> float | None:
    """Return ``default`` if there are no labels, the label value if all labels are equal, and otherwise None."""
    min_label, max_label = df.selectExpr(
        f"min(double({label}))", f"max(double({label}))"
    ).first()
    if min_label is None:
        return default
    return min_label if min_label == max_label else None


def _prepare_training_data(
    df: DataFrame, features: Sequence[str], label: str, weight: str = "1"
) -> DataFrame:
    columns = expr(f"double({label}) AS label"), expr(f"double({weight}) AS weight")
    return df.where(f"({label}) IS NOT NULL").select(feature_vector(features), *columns)


def _fit_least_squares(
    df: DataFrame, features: Sequence[str], label: str, weight: str = "1"
) -> str:
    regression = LinearRegression(
        solver="normal", regParam=L2_REG_PARAM, weightCol="weight"
    )
    model = regression.fit(_prepare_training_data(df, features, label, weight))
    return _linear_score_sql(features, model.coefficients, model.intercept)


def fit_regression(
    df: DataFrame, features: Sequence[str], label: str, default: float
) -> Column:
    """Fit a least-squares regression on the labeled rows. Predict ``default`` if there are none."""
    if (constant := _get_constant_prediction(df, label, default)) is not None:
        return lit(constant)
    return expr(_fit_least_squares(df, features, label))


def fit_median_regression(
    df: DataFrame, features: Sequence[str], label: str, weight: str, default: float
) -> Column:
    """Approximately minimize weighted absolute error using iteratively reweighted least squares (IRLS)."""
    if (constant := _get_constant_prediction(df, label, default)) is not None:
        return lit(constant)
    score_sql = _fit_least_squares(df, features, label, weight)
    for _ in range(IRLS_ITERATIONS):
        residual_sql = f"greatest(abs({label} - ({score_sql})), {MIN_RESIDUAL})"
        score_sql = _fit_least_squares(
            df, features, label, f"{weight} / {residual_sql}"
        )
    return expr(score_sql)


def fit_logistic_regression(
    df: DataFrame, features: Sequence[str], label: str
) -> Column:
    """Fit a logistic regression on the rows with a boolean label. Predict 0.5 if there are none."""
    if (constant := _get_constant_prediction(df, label, 0.5)) is not None:
        return lit(constant)
    regression = LogisticRegression(
        family="binomial", regParam=L2_REG_PARAM, maxIter=50, tol=1e-4
    )
    model = regression.fit(_prepare_training_data(df, features, label))
    return expr(
        f"1 / (1 + exp(-({_linear_score_sql(features, model.coefficients, model.intercept)})))"
    )
