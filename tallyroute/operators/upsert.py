"""Upsert one DataFrame into another by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyroute.functions.casts import conform_to_schema
from tallyroute.operators.joins import null_safe_join


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``updates``, which has one row per key, into ``target``. Key matching is null-safe.

    An update overwrites every column it contains, even with null. Columns found only in ``target``
    are preserved, and are null on inserted rows. The added column ``change`` is 'inserted', 'updated' or
    'unchanged'.
    """
    updates = conform_to_schema(
        updates,
        {name: dtype for name, dtype in target.dtypes if name in updates.columns},
    )
    value_cols = [column for column in updates.columns if column not in keys]
    struct_sql = f"struct({', '.join(value_cols)})"
    joined = null_safe_join(
        target.selectExpr("*", f"{struct_sql} AS _old"),
        updates.selectExpr(*keys, f"{struct_sql} AS _new"),
        keys,
        "full",
    )
    merge_exprs = (
        (
            f"if(_new IS NULL, {column}, _new.{column}) AS {column}"
            if column in value_cols
            else column
        )
        for column in target.columns
    )
    change_sql = "CASE WHEN _old IS NULL THEN 'inserted' WHEN _new <> _old THEN 'updated' ELSE 'unchanged' END"
    return joined.selectExpr(*merge_exprs, f"{change_sql} AS change")
