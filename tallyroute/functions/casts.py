"""Checked casts that fail the job instead of silently losing a value, regardless of ANSI mode."""

from collections.abc import Mapping

from pyspark.sql import DataFrame


def _checked_cast(name: str, dtype: str) -> str:
    error_expr = (
        f"raise_error(concat('{name} = ', string({name}), ' does not fit {dtype}'))"
    )
    return f"coalesce(try_cast({name} AS {dtype}), if({name} IS NULL, NULL, {error_expr})) AS {name}"


def conform_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select only the columns in ``schema``, cast to their declared types. Decimals round half away from zero."""
    current_dtypes = dict(df.dtypes)
    return df.selectExpr(
        *(
            name if current_dtypes.get(name) == dtype else _checked_cast(name, dtype)
            for name, dtype in schema.items()
        )
    )


def cast_columns(df: DataFrame, **dtypes: str) -> DataFrame:
    """Apply checked casts to the given columns, leaving all others unchanged."""
    return conform_to_schema(df, {**dict(df.dtypes), **dtypes})
