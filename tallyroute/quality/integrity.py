"""Star schema constraint checks for stored tables and pending batches."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame

from tallyroute.operators.constraints import (
    find_duplicate_keys,
    find_null_values,
    find_orphan_rows,
)
from tallyroute.plans.dimensions import DIMENSIONS, Dimension, read_key_map
from tallyroute.plans.loads import read_pending_rows
from tallyroute.schemas import FCT_DELIVERIES, STG_COURIERS, STG_DELIVERIES
from tallyroute.warehouse.layers import Warehouse

# Staging columns required by the star schema loads. Only a null order ID blocks a row from getting a fact key.
REQUIRED_COLUMNS = {
    STG_DELIVERIES: (
        "order_id",
        "order_ts",
        "delivery_id",
        "delivery_ts",
        "courier_id",
    ),
    STG_COURIERS: ("courier_id",),
}


def find_pending_key_collisions(warehouse: Warehouse, run_date: date) -> DataFrame:
    """Return source IDs that are duplicated in a dimension's pending batch or already exist in the dimension."""

    def find_collisions(dimension: Dimension) -> DataFrame:
        batch_df = read_pending_rows(warehouse, dimension.workflow, run_date)
        duplicates_df = find_duplicate_keys(
            batch_df,
            read_key_map(warehouse, dimension),
            dimension.staged_id,
            "min(id) AS first_id",
        )
        return duplicates_df.selectExpr(
            f"'{dimension.spec.name}' AS table_name",
            f"{dimension.staged_id} AS key_value",
            "batch_rows",
            "first_id",
            "in_table",
        )

    return reduce(DataFrame.union, map(find_collisions, DIMENSIONS))


def find_missing_staged_values(warehouse: Warehouse) -> DataFrame:
    """Return one row per null value in a required staging column."""
    violation_dfs = (
        find_null_values(warehouse.read(spec), columns).selectExpr(
            f"'{spec.layer}_{spec.name}' AS table_name",
            "id",
            "column_name",
            "load_date",
            "column_name = 'order_id' AS blocking",
        )
        for spec, columns in REQUIRED_COLUMNS.items()
    )
    return reduce(DataFrame.union, violation_dfs)


def find_orphaned_facts(warehouse: Warehouse) -> DataFrame:
    """Return one row per fact row and foreign key that has no match in its dimension."""
    facts_df = warehouse.read(FCT_DELIVERIES)

    def find_orphans(dimension: Dimension) -> DataFrame:
        fact_keys_df = facts_df.selectExpr(
            "order_id_dwh", f"{dimension.key} AS missing_key"
        )
        dimension_keys_df = warehouse.read(dimension.spec).selectExpr(
            f"{dimension.key} AS missing_key"
        )
        orphans_df = find_orphan_rows(fact_keys_df, dimension_keys_df, "missing_key")
        return orphans_df.selectExpr(
            "order_id_dwh", f"'{dimension.key}' AS column_name", "missing_key"
        )

    return reduce(DataFrame.union, map(find_orphans, DIMENSIONS))
