"""Parquet tables with atomic writes.

Overwriting Parquet in place loses data when a job fails midway, and breaks plans that read their
own target. Each write therefore goes to a new directory and is committed by adding a small versioned
manifest that lists the table's current directories. Files are never modified or deleted.
"""

import json
import uuid
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from functools import reduce
from threading import RLock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroute.files import HadoopPath
from tallyroute.functions.casts import conform_to_schema
from tallyroute.functions.times import timestamp_literal
from tallyroute.operators.constraints import ConstraintError
from tallyroute.runtime import observe, get_shuffle_partitions
from tallyroute.schemas import TableSpec
from tallyroute.warehouse.buckets import read_buckets, write_buckets


def periods_from(start_period: int) -> range:
    """Return a range covering all months from ``start_period`` (yyyymm) onward."""
    return range(start_period, 2**62)


class Batch(NamedTuple):
    """An idempotency key that lets a writer retry a failed write without duplicating data."""

    writer: str
    mark: str


class WriteResult(NamedTuple):
    """The rows that a write added, as read back from storage."""

    rows: DataFrame
    count: int


@dataclass(frozen=True)
class Part:
    """A manifest entry: one monthly partition, or unpartitioned Parquet data if ``period`` is None.

    Reads are filtered by the ``keep`` predicate.
    Stored manifests use relative paths ("./") for the table's own directories, so that a warehouse can be moved.
    ``maxima`` holds max statistics for the incremental columns (``TableSpec.rising``), with timestamps as strings.
    A flat export has neither ``maxima`` nor ``buckets``.
    """

    path: str
    period: int | None = None
    keep: str = "true"
    maxima: dict[str, int | str | None] = field(default_factory=dict)
    buckets: int | None = None

    def may_exceed(self, column: str, bound: int | datetime) -> bool:
        if column not in self.maxima:
            return True
        return self.maxima[column] is not None and self.maxima[column] > _to_comparable(
            bound
        )

    def where(self, condition: str) -> "Part":
        clause = f" AND ({condition})"
        return self if clause in self.keep else replace(self, keep=self.keep + clause)


@dataclass(frozen=True)
class Manifest:
    """A table version: its parts and the last batch committed by each writer."""

    version: int = 0
    parts: tuple[Part, ...] = ()
    marks: dict[str, str] = field(default_factory=dict)


def _to_comparable(value: int | datetime | None) -> int | str | None:
    return (
        value.isoformat(" ", "microseconds") if isinstance(value, datetime) else value
    )


def greater_than_expr(column: str, bound: int | datetime) -> str:
    return f"{column} > {timestamp_literal(bound) if isinstance(bound, datetime) else bound}"


def _rebase_paths(parts: Collection[Part], old: str, new: str) -> tuple[Part, ...]:
    return tuple(
        (
            replace(part, path=new + part.path.removeprefix(old))
            if part.path.startswith(old)
            else part
        )
        for part in parts
    )


class Table:
    """A table handle that reads a snapshot taken on first use, plus its own writes.

    Until the first write, reads fall back to the flat export in the root, if there is one, or else to
    ``base``. Only one process may write to a table at a time: a commit from a stale handle fails.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: TableSpec,
        base: "Table | None" = None,
    ):
        self.spec = spec
        self.spark = spark
        self._root = root
        self._folder = f"{root}/{spec.layer}/{spec.name}"
        self._base = base
        self._lock = RLock()
        self._manifest: Manifest | None = None

    @property
    def manifest(self) -> Manifest:
        with self._lock:
            self._manifest = self._manifest or self._load_manifest()
            return self._manifest

    def exists(self) -> bool:
        return self.manifest.version > 0 or bool(self.manifest.parts)

    def read(self, periods: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given months. Later writes do not affect the result."""
        parts = self.manifest.parts
        return self._scan(
            parts if periods is None else self._narrow(parts, periods, inside=True)
        )

    def read_above(self, bounds: Mapping[str, int | datetime]) -> DataFrame:
        """Read rows where any given column exceeds its bound. Max statistics prune older parts before file listing."""
        parts = [
            part
            for part in self.manifest.parts
            if any(part.may_exceed(*bound) for bound in bounds.items())
        ]
        return self._scan(parts).where(
            " OR ".join(greater_than_expr(*bound) for bound in bounds.items())
        )

    def largest(self, column: str) -> int | None:
        """Return the maximum written to an incremental column. Only flat exports lack statistics and need a scan."""
        parts = self.manifest.parts
        max_values = [part.maxima.get(column) for part in parts]
        if parts_without_stats := [part for part in parts if column not in part.maxima]:
            max_values.append(
                self._scan(parts_without_stats).agg(F.max(column)).first()[0]
            )
        return max((value for value in max_values if value is not None), default=None)

    def align(self, df: DataFrame, join_key: str) -> DataFrame:
        """Repartition ``df`` to match the table's bucketing, if any, so that joining the two shuffles only ``df``."""
        num_buckets = self.manifest.parts and self.manifest.parts[0].buckets
        return df.repartition(num_buckets, join_key) if num_buckets else df

    def append(self, df: DataFrame, batch: Batch | None = None) -> WriteResult:
        """Append rows without deduplication."""
        return self.replace(df, periods=(), batch=batch)

    def replace(
        self,
        df: DataFrame,
        periods: Collection[int] | None = None,
        batch: Batch | None = None,
    ) -> WriteResult:
        """Atomically remove the given months (all data by default) and append ``df``."""
        new_parts, row_count = self._write(df)
        with self._lock:
            current = self.manifest
            if batch and current.marks.get(batch.writer) == batch.mark:
                return WriteResult(self._scan([]), 0)
            retained_parts = (
                []
                if periods is None
                else self._narrow(current.parts, periods, inside=False)
            )
            last_batch_ids = (
                {**current.marks, batch.writer: batch.mark} if batch else current.marks
            )
            self._publish(
                Manifest(
                    current.version + 1, (*retained_parts, *new_parts), last_batch_ids
                )
            )
        return WriteResult(self._scan(new_parts), row_count)

    def clear(self, batch: Batch | None = None) -> None:
        """Truncate the table."""
        with self._lock:
            last_batch_ids = self.manifest.marks | (dict([batch]) if batch else {})
            self._publish(Manifest(self.manifest.version + 1, (), last_batch_ids))

    def rebalance(self, df: DataFrame) -> DataFrame:
        """Rebalance by month before a write, so that a small partition yields one file and a large one is split."""
        return df.selectExpr("*", f"{self.spec.period} AS period").hint(
            "rebalance", "period"
        )

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        with self._lock:
            if not self.exists():
                self._publish(Manifest(version=1))

    def _write(self, df: DataFrame) -> tuple[list[Part], int]:
        spec = self.spec
        path = f"{self._folder}/{uuid.uuid4().hex}"
        null_count_exprs = {
            f"null_{column}": f"count_if({column} IS NULL)" for column in spec.required
        }
        max_exprs = {f"max_{column}": f"max({column})" for column in spec.rising}
        # The first write fixes the bucket count. A table that began as a flat export stays unbucketed.
        existing_parts = self.manifest.parts
        output_df = conform_to_schema(df, spec.columns)
        num_buckets = spec.bucket_by and (
            existing_parts[0].buckets
            if existing_parts
            else get_shuffle_partitions(self.spark)
        )
        output_df = (
            output_df.repartition(num_buckets, spec.bucket_by)
            if num_buckets
            else output_df
        )
        output_df, observation = observe(
            output_df, {"rows": "count(*)", **null_count_exprs, **max_exprs}
        )
        if num_buckets:
            write_buckets(output_df, path, spec.bucket_by, num_buckets)
            parts = [Part(path, buckets=num_buckets)]
        elif spec.period:
            output_df.selectExpr("*", f"{spec.period} AS period").write.partitionBy(
                "period"
            ).parquet(path)
            partition_dirs = HadoopPath(self.spark, f"{path}/period=*").matches()
            parts = [
                Part(f"{path}/{name}", int(name.removeprefix("period=")))
                for name in partition_dirs
            ]
        else:
            output_df.write.parquet(path)
            parts = [Part(path)]
        metrics = observation.get
        if violations := {
            rule: metrics[rule] for rule in null_count_exprs if metrics[rule]
        }:
            raise ConstraintError(spec.full_name, violations)
        max_values = {
            column: _to_comparable(metrics[f"max_{column}"]) for column in spec.rising
        }
        return [
            replace(part, maxima=max_values) for part in parts if metrics["rows"]
        ], metrics["rows"]

    def _narrow(
        self, parts: Collection[Part], periods: Collection[int], inside: bool
    ) -> list[Part]:
        """Select data inside or outside the given months by pruning partitions and filtering unpartitioned parts."""
        if not periods:
            return [] if inside else list(parts)
        if isinstance(periods, range):
            predicate = f"{self.spec.period} BETWEEN {periods[0]} AND {periods[-1]}"
        else:
            predicate = (
                f"{self.spec.period} IN ({', '.join(map(str, sorted(periods)))})"
            )
        partitions = [
            part
            for part in parts
            if part.period is not None and (part.period in periods) == inside
        ]
        return partitions + [
            part.where(predicate if inside else f"NOT {predicate}")
            for part in parts
            if part.period is None
        ]

    def _scan(self, parts: Collection[Part]) -> DataFrame:
        paths_by_predicate: dict[str, list[str]] = {}
        for part in parts:
            paths_by_predicate.setdefault(part.keep, []).append(part.path)
        if not paths_by_predicate:
            null_exprs = (
                f"CAST(NULL AS {dtype}) AS {name}"
                for name, dtype in self.spec.columns.items()
            )
            return self.spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")
        if num_buckets := next(iter(parts)).buckets:
            return read_buckets(
                self.spark, self.spec, [part.path for part in parts], num_buckets
            )
        reader = self.spark.read.schema(self.spec.ddl)
        return reduce(
            DataFrame.union,
            (
                reader.parquet(*paths).where(predicate)
                for predicate, paths in paths_by_predicate.items()
            ),
        )

    def _load_manifest(self) -> Manifest:
        if latest := HadoopPath(
            self.spark, f"{self._folder}/_manifests/*.json"
        ).last_match():
            manifest_data = json.loads(
                HadoopPath(
                    self.spark, f"{self._folder}/_manifests/{latest}"
                ).read_text()
            )
            parts = _rebase_paths(
                [Part(**part) for part in manifest_data["parts"]],
                "./",
                f"{self._folder}/",
            )
            return Manifest(manifest_data["version"], parts, manifest_data["marks"])
        export_path = f"{self._root}/{self.spec.export_name}.parquet"
        if self.spec.export_name and HadoopPath(self.spark, export_path).exists():
            return Manifest(
                parts=(Part(export_path, keep=self.spec.export_filter or "true"),)
            )
        return self._base.manifest if self._base else Manifest()

    def _publish(self, manifest: Manifest) -> None:
        relative_manifest = replace(
            manifest, parts=_rebase_paths(manifest.parts, f"{self._folder}/", "./")
        )
        manifest_json = json.dumps(
            {"schema": self.spec.ddl, **asdict(relative_manifest)}
        )
        HadoopPath(
            self.spark, f"{self._folder}/_manifests/{manifest.version:012d}.json"
        ).create_text(manifest_json)
        self._manifest = manifest
