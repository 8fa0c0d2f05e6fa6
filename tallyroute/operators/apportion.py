"""Allocate an integer amount across the rows of a group so that the parts sum exactly to the total."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyroute.operators.joins import lookup_join
from tallyroute.operators.windows import SlicedWindow, group_sum, running_sum


def apportion(
    df: DataFrame, budgets: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Allocate each group's units by the largest-remainder method, using only integer arithmetic.

    ``df`` has the keys, ``id_col`` and a non-negative integer ``weight``. ``budgets`` has one row per
    group with its ``units``, ``total_weight`` and ``row_count``. Each row gets its proportional share
    rounded down, and leftover units go to the largest remainders, with ties broken by lowest id. A group
    with zero total weight is split equally. Returns ``id_col``, the keys and ``part``.
    """
    weighted = lookup_join(df, budgets, keys, "inner", match_nulls=True).selectExpr(
        id_col,
        *keys,
        "units",
        "if(total_weight = 0, 1, weight) AS weight",
        "if(total_weight = 0, row_count, total_weight) AS divisor",
    )
    # Wide decimals are slow, so they are used only where the product overflows 64 bits.
    product = "try_multiply(units, weight)"
    wide_product = "(CAST(units AS decimal(18,0)) * CAST(weight AS decimal(18,0)))"
    shares = weighted.selectExpr(
        id_col,
        *keys,
        "units",
        f"coalesce({product} DIV divisor, {wide_product} DIV divisor) AS whole",
        f"-coalesce({product} % divisor, bigint({wide_product} % divisor)) AS shortfall",
    )
    ranked = SlicedWindow(keys, ["shortfall", id_col]).compute(
        shares, place=running_sum("1"), given=group_sum("whole")
    )
    return ranked.selectExpr(
        id_col, *keys, "whole + if(place <= units - given, 1, 0) AS part"
    )
