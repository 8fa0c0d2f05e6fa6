"""Create a warehouse, either empty or as a copy of an existing one."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame

from tallyroute.runtime import run_concurrently
from tallyroute.schemas import LAYER_TABLES, TableSpec
from tallyroute.warehouse.layers import Warehouse


def create_tables(
    warehouse: Warehouse,
    source: Warehouse | None = None,
    specs: Sequence[TableSpec] = LAYER_TABLES,
) -> None:
    """Create any missing staging, star schema and mart tables, copying rows from ``source`` if given.

    Each table is created and populated atomically, so an interrupted migration can be resumed by rerunning it.
    """

    def create_table(spec: TableSpec) -> None:
        table = warehouse.table(spec)
        if source is None:
            table.create()
        elif not table.exists():
            table.append(source.read(spec))

    run_concurrently(warehouse.spark, *(partial(create_table, spec) for spec in specs))


def describe_tables(warehouse: Warehouse) -> DataFrame:
    """Return the row count and maximum key of each staging, star schema and mart table."""
    summaries = (
        warehouse.read(spec).selectExpr(
            f"'{spec.layer}' AS layer",
            f"'{spec.name}' AS table_name",
            "count(*) AS row_count",
            f"max({spec.key}) AS max_key",
        )
        for spec in LAYER_TABLES
    )
    return reduce(DataFrame.union, summaries)
