"""Access to all warehouse tables and cursors under one root directory."""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, to_json

from tallyroute.files import HadoopPath
from tallyroute.functions.values import JSON_OPTIONS
from tallyroute.runtime import scratch_path
from tallyroute.schemas import (
    DDS_SETTINGS,
    LAYER_TABLES,
    QUARANTINE,
    STG_SETTINGS,
    TableSpec,
)
from tallyroute.warehouse.cursors import Cursor, CursorTable, Workflow
from tallyroute.warehouse.tables import Batch, Table

# Default run date for the named queries.
DEFAULT_RUN_DATE = date(2024, 3, 31)


class Warehouse:
    """The tables under ``root``, which may also be a flat export with one Parquet file per table.

    If ``base`` is given, the warehouse starts as a shallow clone of it. Writes go to ``root``
    only, so a job can be tested on production data while storing only its own output.
    """

    def __init__(self, spark: SparkSession, root: str, base: "Warehouse | None" = None):
        self.spark = spark
        self.root = HadoopPath(spark, str(root)).qualified()
        self.base = base
        self._tables: dict[TableSpec, Table] = {}
        self._cursors = {
            spec: CursorTable(self.table(spec)) for spec in (STG_SETTINGS, DDS_SETTINGS)
        }

    @classmethod
    def scratch(cls, spark: SparkSession, copy_of: str | None = None) -> "Warehouse":
        """Create a warehouse in the shared scratch directory, either empty or as a shallow clone of ``copy_of``."""
        return cls(
            spark,
            scratch_path(spark, "warehouse"),
            cls(spark, copy_of) if copy_of else None,
        )

    def reopen(self) -> "Warehouse":
        """Reopen the warehouse from persisted state, as a new process would."""
        return Warehouse(self.spark, self.root, self.base)

    def table(self, spec: TableSpec) -> Table:
        base_table = self.base.table(spec) if self.base else None
        return self._tables.setdefault(
            spec, Table(self.spark, self.root, spec, base_table)
        )

    def read(
        self, spec: TableSpec, periods: Collection[int] | None = None
    ) -> DataFrame:
        """Read a table. A missing landing, staging, star schema or ledger table raises; others read as empty."""
        return self.existing(spec).read(periods)

    def existing(self, spec: TableSpec) -> Table:
        table = self.table(spec)
        if spec.export_name and not table.exists():
            raise FileNotFoundError(
                f"there is no table {spec.full_name} in {(self.base or self).root}"
            )
        return table

    def snapshot(self, *specs: TableSpec) -> "Warehouse":
        """Return a snapshot for reading, with the given tables pinned to their current versions."""
        snapshot = self.reopen()
        for spec in specs:
            snapshot.existing(spec)
        return snapshot

    def largest_key(self, spec: TableSpec) -> int:
        """Return the maximum value of the table's key (first) column, or 0 if the table is empty."""
        return self.existing(spec).largest(spec.key) or 0

    def saved_cursor(self, workflow: Workflow) -> Cursor | None:
        return self._cursors[workflow.settings].saved(workflow)

    def cursor(self, workflow: Workflow, run_date: date) -> Cursor:
        """Return the saved cursor, falling back to the workflow's first-run default."""
        saved = self.saved_cursor(workflow)
        return workflow.first_cursor(run_date) if saved is None else saved

    def save_cursors(self, cursors: Mapping[Workflow, Cursor | None]) -> None:
        """Persist cursors. A value of None, produced by an empty batch, leaves that cursor unchanged."""
        for spec, table in self._cursors.items():
            updates = {
                workflow: cursor
                for workflow, cursor in cursors.items()
                if workflow.settings is spec and cursor is not None
            }
            if updates:
                table.save(updates)

    def quarantine(
        self, job: str, rejected_df: DataFrame, batch: Batch, may_overlap: bool = False
    ) -> int:
        """Quarantine a job's rejected rows, each with its ``reason``, and return the number written.

        Set ``may_overlap`` if the batch can overlap the job's earlier batches, to skip rows already quarantined.
        """
        record_json = to_json(expr("struct(* EXCEPT (reason))"), JSON_OPTIONS)
        df = rejected_df.select(
            lit(job).alias("job"),
            lit(batch.mark).alias("batch"),
            "reason",
            record_json.alias("record"),
        )
        if may_overlap:
            df = df.join(
                self.read(QUARANTINE).where(col("job") == job),
                ["reason", "record"],
                "left_anti",
            )
        return self.table(QUARANTINE).append(df, batch).count

    def create_views(self) -> None:
        """Register the current tables as Spark SQL temporary views, such as ``dds_fct_deliveries``."""
        for spec in (*LAYER_TABLES, QUARANTINE):
            self.read(spec).createOrReplaceTempView(f"{spec.layer}_{spec.name}")
