"""Consecutive row numbers, without a single-partition sort."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from tallyroute.runtime import materialize

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_MASK = (1 << 33) - 1


def number_rows(df: DataFrame, output_col: str, first: int = 0) -> DataFrame:
    """Add consecutive row numbers as ``output_col``, starting at ``first``, in the current order of ``df``."""
    return _number_leading_rows(df, output_col, first, "true")


def number_unkeyed_rows(
    df: DataFrame, key: str, output_col: str, order: Sequence[str] = ()
) -> DataFrame:
    """Number the rows whose ``key`` is null, starting at 1. Rows are shuffled only if ``order`` is given."""
    other_cols = [column for column in df.columns if column != key]
    sorted_df = (
        df.orderBy(key, *order, *other_cols)
        if order
        else df.sortWithinPartitions(key, *other_cols)
    )
    return _number_leading_rows(sorted_df, output_col, 1, f"{key} IS NULL")


def _number_leading_rows(
    df: DataFrame, output_col: str, first: int, condition: str
) -> DataFrame:
    """Number the rows that match ``condition``. They must come first in each partition.

    Rows are numbered within each partition, then offset by the counts of the preceding partitions. They are
    materialized in between, so that the numbers are stable across executor loss and repeated reads.
    """
    indexed = materialize(
        df.selectExpr(
            "*",
            "spark_partition_id() AS _part",
            f"monotonically_increasing_id() & {_ROW_MASK} AS _row",
        )
    )
    row_counts = dict(indexed.where(condition).groupBy("_part").count().collect())
    offsets = accumulate(
        (row_counts.get(part_id, 0) for part_id in range(max(row_counts, default=0))),
        initial=first,
    )
    offset_sql = f"from_json('{json.dumps(list(offsets))}', 'array<bigint>')[_part]"
    return indexed.selectExpr(
        "* EXCEPT (_part, _row)",
        f"if({condition}, {offset_sql} + _row, NULL) AS {output_col}",
    )
