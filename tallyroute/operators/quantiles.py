"""Distributed exact percentiles per group. Spark's built-ins hold a group's distinct values in one task's memory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyroute.operators.windows import SlicedWindow, group_sum, running_sum


def exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute nearest-rank percentiles from a histogram with one ``count`` per group and ``value_col``.

    Returns the keys, the group's total ``count`` and one column per entry of ``percentiles``: the value
    at rank ceil(count * percentile / 100).
    """
    ranked = SlicedWindow(keys, [value_col]).compute(
        histogram, reach=running_sum("count"), size=group_sum("count")
    )
    percentile_exprs = (
        expr(
            f"min({value_col}) FILTER (WHERE reach * 100 >= size * {percentile}) AS {name}"
        )
        for name, percentile in percentiles.items()
    )
    return ranked.groupBy(*keys).agg(expr("max(size) AS count"), *percentile_exprs)
