"""Integrity constraint checks that query for violating rows, since Parquet does not enforce constraints."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tallyroute.operators.joins import lookup_join


class ConstraintError(ValueError):
    """Raised when rows violate a constraint. The rows are not published."""

    def __init__(self, table: str, violations: Mapping[str, int]):
        self.violations = dict(violations)
        summary = ", ".join(
            f"{rule}: {count}" for rule, count in sorted(violations.items())
        )
        super().__init__(f"rows for {table} break constraints ({summary})")


def find_duplicate_keys(
    batch: DataFrame, table: DataFrame, key: str, *agg_exprs: str
) -> DataFrame:
    """Find non-null keys that are duplicated within the batch or already exist in the table.

    Returns the key, ``batch_rows``, the SQL aggregates in ``agg_exprs`` and ``in_table``.
    """
    key_counts = (
        batch.where(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(expr("count(*) AS batch_rows"), *map(expr, agg_exprs))
    )
    existing_keys = table.select(key).distinct().withColumn("in_table", lit(True))
    return (
        key_counts.join(existing_keys, key, "left")
        .fillna({"in_table": False})
        .where("batch_rows > 1 OR in_table")
    )


def find_null_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per null value in ``columns``, with its ``column_name``."""
    null_names_sql = ", ".join(
        f"if({column} IS NULL, '{column}', NULL)" for column in columns
    )
    invalid = df.where(" OR ".join(f"{column} IS NULL" for column in columns))
    return invalid.selectExpr(
        "*", f"explode(array({null_names_sql})) AS column_name"
    ).where("column_name IS NOT NULL")


def find_orphan_rows(df: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return the rows whose non-null foreign ``key`` is missing from the parent table."""
    return lookup_join(
        df.where(f"{key} IS NOT NULL"), parent.select(key), [key], "left_anti"
    )


def assert_no_violations(table: str, violations: Mapping[str, DataFrame]) -> None:
    """Evaluate all rules in one query and raise ``ConstraintError`` if any has violating rows."""
    tagged_violations = (
        df.select(lit(rule).alias("rule")) for rule, df in violations.items()
    )
    counts = dict(
        reduce(DataFrame.union, tagged_violations).groupBy("rule").count().collect()
    )
    if counts:
        raise ConstraintError(table, counts)
