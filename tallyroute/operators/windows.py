"""Window functions over groups that are too large for one task.

A regular window sends a whole group to one task. Here the rows are range-partitioned by group and
sort key, which splits a large group into many consecutive slices. The window runs within each slice,
and one summary row per slice provides the carry-over from the group's other slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    lag,
    lead,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tallyroute.operators.joins import null_safe_join
from tallyroute.runtime import materialize, get_shuffle_partitions

_SLICE_COLUMN = "_slice"
_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function evaluated in three steps.

    ``summarize`` aggregates a slice, given the rows' sort key. ``carry`` combines the summaries over
    a window of the group's slices. ``finish`` applies that carry-over within the slice's own window.
    """

    summarize: Callable[[Column], Column]
    carry: Callable[[str, WindowSpec], Column]
    finish: Callable[[str, WindowSpec], Column]


def running_sum(expr: str) -> SlicedWindowFunction:
    """Sum a SQL expression from the group's first row through the current row, treating null as 0."""
    value = F.expr(expr)
    return SlicedWindowFunction(
        lambda _: F.sum(value),
        lambda summary, window: F.sum(summary).over(window.rowsBetween(_START, -1)),
        lambda carry, window: zeroifnull(carry)
        + F.sum(zeroifnull(value)).over(window.rowsBetween(_START, 0)),
    )


def group_sum(expr: str) -> SlicedWindowFunction:
    """Sum a SQL expression over the whole group."""
    value = F.expr(expr)
    return SlicedWindowFunction(
        lambda _: F.sum(value),
        lambda summary, window: F.sum(summary).over(window.rowsBetween(_START, _END)),
        lambda carry, window: coalesce(
            carry, F.sum(value).over(window.rowsBetween(_START, _END))
        ),
    )


def previous_row(*columns: str) -> SlicedWindowFunction:
    """Get the previous row's ``columns`` as a struct, like ``lag``. Null on the group's first row."""
    values = struct(*columns)
    return SlicedWindowFunction(
        lambda sort_key: max_by(values, sort_key),
        lambda summary, window: lag(summary).over(window),
        lambda carry, window: coalesce(lag(values).over(window), carry),
    )


def next_row(*columns: str) -> SlicedWindowFunction:
    """Get the next row's ``columns`` as a struct, like ``lead``. Null on the group's last row."""
    values = struct(*columns)
    return SlicedWindowFunction(
        lambda sort_key: min_by(values, sort_key),
        lambda summary, window: lead(summary).over(window),
        lambda carry, window: coalesce(lead(values).over(window), carry),
    )


@dataclass(frozen=True)
class SlicedWindow:
    """A window partitioned by ``keys`` (null-safe), in ascending ``order``, which must be unique within a group."""

    keys: Sequence[str]
    order: Sequence[str]

    def compute(self, df: DataFrame, **window_funcs: SlicedWindowFunction) -> DataFrame:
        """Add one column per window function."""
        return self.apply(self.slice(df), **window_funcs).drop(_SLICE_COLUMN)

    def slice(self, df: DataFrame) -> DataFrame:
        """Range-partition the rows into slices.

        The result is materialized, since Spark resamples the range boundaries on every evaluation.
        """
        partitioned = df.repartitionByRange(*self.keys, *self.order)
        return materialize(partitioned.withColumn(_SLICE_COLUMN, spark_partition_id()))

    def apply(
        self, sliced: DataFrame, **window_funcs: SlicedWindowFunction
    ) -> DataFrame:
        """Add one column per window function to sliced rows. The result can be filtered and passed in again."""
        slice_keys = [*self.keys, _SLICE_COLUMN]
        carry_funcs = {f"_carried_{name}": func for name, func in window_funcs.items()}
        sort_key = struct(*self.order)
        summary_window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        carry_df = (
            sliced.groupBy(*slice_keys)
            .agg(
                *(
                    func.summarize(sort_key).alias(name)
                    for name, func in carry_funcs.items()
                )
            )
            .withColumns(
                {
                    "_slices": count(_SLICE_COLUMN).over(
                        summary_window.rowsBetween(_START, _END)
                    ),
                    **{
                        name: func.carry(name, summary_window)
                        for name, func in carry_funcs.items()
                    },
                }
            )
            .where("_slices > 1")
        )
        # Give each slice its own partition; hash partitioning could put several large slices in one.
        repartitioned = sliced.repartitionById(
            get_shuffle_partitions(sliced.sparkSession), _SLICE_COLUMN
        )
        # Safe to broadcast: each boundary splits at most one group, giving fewer than two carry rows per partition.
        joined = null_safe_join(repartitioned, broadcast(carry_df), slice_keys, "left")
        row_window = Window.partitionBy(*slice_keys).orderBy(*self.order)
        outputs = {
            name: window_funcs[name].finish(carry, row_window)
            for name, carry in zip(window_funcs, carry_funcs)
        }
        return joined.withColumns(outputs).drop("_slices", *carry_funcs)
