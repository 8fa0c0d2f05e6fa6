"""The three insert-only dimensions, which map each source id to a stable surrogate key."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyroute.operators.joins import HotKeys, lookup_join
from tallyroute.operators.numbering import number_unkeyed_rows
from tallyroute.plans.loads import LoadResult, PendingBatch
from tallyroute.runtime import run_concurrently
from tallyroute.schemas import (
    DM_COURIERS,
    DM_DELIVERIES,
    DM_ORDERS,
    FCT_DELIVERIES,
    TableSpec,
)
from tallyroute.warehouse.cursors import (
    LOAD_COURIERS,
    LOAD_DELIVERIES,
    LOAD_ORDERS,
    Workflow,
)
from tallyroute.warehouse.layers import Warehouse
from tallyroute.warehouse.tables import WriteResult


@dataclass(frozen=True)
class Dimension:
    """A dimension's table spec, load workflow, and staging columns for its source id and attributes."""

    spec: TableSpec
    workflow: Workflow
    staged_id: str
    attributes: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return f"{self.staged_id}_dwh"

    @property
    def source_id(self) -> str:
        return f"{self.staged_id}_source"


ORDERS = Dimension(DM_ORDERS, LOAD_ORDERS, "order_id")
DELIVERIES = Dimension(DM_DELIVERIES, LOAD_DELIVERIES, "delivery_id")
COURIERS = Dimension(DM_COURIERS, LOAD_COURIERS, "courier_id", ("name",))
DIMENSIONS = (ORDERS, DELIVERIES, COURIERS)


class DimensionUpdate(NamedTuple):
    """The result of a dimension append and a materialized map of the requested ids to surrogate keys."""

    added: WriteResult
    keys: DataFrame


def read_key_map(warehouse: Warehouse, dimension: Dimension) -> DataFrame:
    """Read the dimension's surrogate keys and source ids, aliasing the id to its staging column name."""
    return warehouse.read(dimension.spec).selectExpr(
        dimension.key, f"{dimension.source_id} AS {dimension.staged_id}"
    )


def key_map(warehouse: Warehouse, dimension: Dimension) -> DataFrame:
    """Return one surrogate key per source id, so duplicate dimension rows cannot cause join fan-out."""
    return (
        read_key_map(warehouse, dimension)
        .where(f"{dimension.staged_id} IS NOT NULL")
        .groupBy(dimension.staged_id)
        .agg(expr(f"min({dimension.key}) AS {dimension.key}"))
    )


def with_surrogate_keys(
    warehouse: Warehouse,
    df: DataFrame,
    dimensions: Sequence[Dimension],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Look up surrogate keys by source id. Null or unmatched ids get a null key."""
    hot_keys = hot_keys or HotKeys(
        df, *([dimension.staged_id] for dimension in dimensions)
    )
    for dimension in dimensions:
        df = lookup_join(
            df, key_map(warehouse, dimension), [dimension.staged_id], hot_keys=hot_keys
        )
    return df


def with_source_ids(
    warehouse: Warehouse, df: DataFrame, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Look up source ids by surrogate key. Null or unmatched keys get a null id."""
    hot_keys = HotKeys(df, *([dimension.key] for dimension in dimensions))
    for dimension in dimensions:
        df = lookup_join(
            df, read_key_map(warehouse, dimension), [dimension.key], hot_keys=hot_keys
        )
    return df


def get_max_surrogate_key(
    warehouse: Warehouse, dimension: Dimension, consult_fact: bool = True
) -> int:
    """Return the highest surrogate key in use, or 0 if there is none.

    If the dimension has lost its latest rows, the fact table still references their keys, and reusing them
    would link old facts to new members. ``consult_fact`` prevents this by also checking the fact table.
    """
    specs = [dimension.spec, FCT_DELIVERIES] if consult_fact else [dimension.spec]
    max_keys = (warehouse.existing(spec).largest(dimension.key) for spec in specs)
    return max((key for key in max_keys if key is not None), default=0)


def lookup_surrogate_keys(
    warehouse: Warehouse, dimension: Dimension, ids_df: DataFrame, how: str
) -> DataFrame:
    """Join distinct source ids to the dimension, without shuffling the dimension if it is bucketed."""
    aligned_df = warehouse.table(dimension.spec).align(ids_df, dimension.staged_id)
    return aligned_df.join(read_key_map(warehouse, dimension), dimension.staged_id, how)


def extend_dimension(
    warehouse: Warehouse,
    dimension: Dimension,
    staged: DataFrame,
    *details: str,
    also_resolve: DataFrame | None = None,
    order: Sequence[str] = (),
    consult_fact: bool = True,
) -> DimensionUpdate:
    """Append new source ids from ``staged`` to the dimension, assigning consecutive surrogate keys.

    Attributes come from each id's first staged row. The returned key map covers all staged ids, existing
    or new, with the SQL aggregates in ``details``, plus the ids in ``also_resolve`` that have a key.
    Downstream steps join to this map, so the dimension, which has as many rows as the fact table, needs
    only one bucketed lookup. Keys are assigned in ascending order of the aggregates named in ``order``.
    """
    id_col = dimension.staged_id
    key_col = dimension.key
    input_df = staged.selectExpr("*", "true AS is_offered")
    if also_resolve is not None:
        input_df = input_df.unionByName(
            also_resolve.selectExpr(id_col, "false AS is_offered"),
            allowMissingColumns=True,
        )
    attribute_exprs = (f"min_by({name}, id) AS {name}" for name in dimension.attributes)
    ids_df = (
        input_df.where(f"{id_col} IS NOT NULL")
        .groupBy(id_col)
        .agg(*map(expr, ("max(is_offered) AS is_offered", *attribute_exprs, *details)))
    )
    lookup_df = (
        lookup_surrogate_keys(warehouse, dimension, ids_df, "left")
        .groupBy(*ids_df.columns)
        .agg(F.min(key_col).alias(key_col))
        .where(f"is_offered OR {key_col} IS NOT NULL")
        .drop("is_offered")
    )
    numbered_df, max_key = run_concurrently(
        warehouse.spark,
        lambda: number_unkeyed_rows(lookup_df, key_col, "place", order),
        lambda: get_max_surrogate_key(warehouse, dimension, consult_fact),
    )
    keyed_df = numbered_df.withColumn(
        key_col, expr(f"coalesce({key_col}, {max_key} + place)")
    )
    new_members_df = keyed_df.where("place IS NOT NULL").withColumnRenamed(
        id_col, dimension.source_id
    )
    return DimensionUpdate(
        warehouse.table(dimension.spec).append(new_members_df),
        keyed_df.drop("place", *dimension.attributes),
    )


def load_dimension(
    warehouse: Warehouse,
    dimension: Dimension,
    batch: PendingBatch,
    *,
    also_resolve: DataFrame | None = None,
    consult_fact: bool = True,
) -> tuple[LoadResult, DataFrame]:
    """Load the dimension's pending batch and return the result with the key map from ``extend_dimension``."""
    write_result, key_map_df = extend_dimension(
        warehouse,
        dimension,
        batch.rows,
        also_resolve=also_resolve,
        consult_fact=consult_fact,
    )
    return (
        LoadResult(
            dimension.workflow,
            *write_result,
            batch.next_cursor,
            {"without_id": batch.without_id},
        ),
        key_map_df,
    )
