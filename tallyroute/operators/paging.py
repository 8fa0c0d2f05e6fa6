"""Deep offset pagination that locates a page by counting rows instead of sorting the whole table."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    desc_nulls_last,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

# Approximate number of split points sampled from the remaining rows in each iteration.
NUM_SPLIT_POINTS = 64
# Maximum offset for the final top-k query.
MAX_SKIPPED_ROWS = 1_000


class SortKey(NamedTuple):
    """A sort column and its direction. Nulls sort last in either direction."""

    column: str
    descending: bool = False

    def order(self) -> Column:
        return (
            desc_nulls_last(self.column)
            if self.descending
            else asc_nulls_last(self.column)
        )


def get_page(
    df: DataFrame, keys: Sequence[SortKey], offset: int, limit: int, position_col: str
) -> DataFrame:
    """Return rows ``offset`` to ``offset + limit - 1`` of a total order, with their position in ``position_col``.

    Each iteration counts the rows before sampled split points, narrowing the page's key range about 30x. These
    scans read only the sort keys, and no rows are shuffled or copied.
    """
    if offset < 0 or limit < 0:
        raise ValueError("offset and limit must not be negative")
    skipped, remaining, seed = 0, None, 0
    while (relative_offset := offset - skipped) > MAX_SKIPPED_ROWS:
        remaining, seed = df.count() if remaining is None else remaining, seed + 1
        if relative_offset >= remaining:
            return df.limit(0).withColumn(position_col, lit(offset).cast("long"))
        if seed > NUM_SPLIT_POINTS:
            raise ValueError("the keys must not tie")
        bucket = pmod(
            xxhash64(lit(seed), *(key.column for key in keys)),
            max(1, remaining // NUM_SPLIT_POINTS),
        )
        sample = (
            df.where(bucket == 0)
            .select(*(col(key.column).cast("string") for key in keys))
            .distinct()
            .collect()
        )
        predicates = [
            lit(False),
            lit(True),
            *(_sorts_before(df, keys, split_point) for split_point in sample),
        ]
        boundaries = dict(
            zip(df.select(*map(count_if, predicates)).first(), predicates)
        )
        start = max(position for position in boundaries if position <= relative_offset)
        end = min(
            position
            for position in boundaries
            if position >= min(relative_offset + limit, remaining)
        )
        df, skipped, remaining = (
            df.where(~boundaries[start] & boundaries[end]),
            skipped + start,
            end - start,
        )
    # The page is a single sorted partition, so the generated ids are consecutive from zero.
    page = (
        df.orderBy(*(key.order() for key in keys)).offset(offset - skipped).limit(limit)
    )
    return page.withColumn(position_col, monotonically_increasing_id() + offset)


def _sorts_before(
    df: DataFrame, keys: Sequence[SortKey], split_point: Sequence[str | None]
) -> Column:
    """Build a predicate for rows that sort before ``split_point``, whose key values are given as strings."""
    predicate = lit(False)
    for key, value_str in reversed(list(zip(keys, split_point))):
        column = col(key.column)
        value = lit(value_str).cast(df.schema[key.column].dataType)
        precedes = coalesce(
            column > value if key.descending else column < value, column.isNotNull()
        )
        predicate = precedes | column.eqNullSafe(value) & predicate
    return predicate
