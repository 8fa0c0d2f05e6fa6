"""Session settings, shared scratch space and common job helpers."""

import json
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, from_json, inline, lit

from tallyroute.files import HadoopPath

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One daily run generates several hundred classes, and a stream reuses the same ones in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for every column expression multiplies the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Thread-local Spark property that holds the directory of the innermost scratch_scope.
_SCOPE_FOLDER = "tallyroute.scratch.scope"
# Without this, Spark keeps a query's shuffle files until garbage collection finds them unused.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. Job results do not depend on these defaults."""
    builder = SparkSession.builder.appName("tallyroute").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name a fresh folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyroute-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/tallyroute/{prefix}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, writer_options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``rows`` to shared storage as Parquet and read them back, so they are computed only once.

    The result survives executor loss, supports column pruning, and has size statistics for join
    planning. Its directory is created here and deleted when the ``scratch_scope`` or the application ends.
    """
    spark = rows.sparkSession
    scope_dir = spark.sparkContext.getLocalProperty(_SCOPE_FOLDER)
    output_dir = (
        f"{scope_dir}/step-{uuid.uuid4().hex}"
        if scope_dir
        else scratch_path(spark, "step")
    )
    rows.write.options(**writer_options or {}).mode("errorifexists").parquet(output_dir)
    if not scope_dir:
        HadoopPath(spark, output_dir).discard_at_exit()
    return spark.read.schema(rows.schema).parquet(output_dir)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete results materialized within a ``with`` block on exit. Write data needed afterwards to a table."""
    sc = spark.sparkContext
    scope_dir = scratch_path(spark, "scope")
    outer_scope_dir = sc.getLocalProperty(_SCOPE_FOLDER)
    sc.setLocalProperty(_SCOPE_FOLDER, scope_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_FOLDER, outer_scope_dir)
        HadoopPath(spark, scope_dir).discard()


def materialize_and_clean_up(
    spark: SparkSession,
    build_df: Callable[[], DataFrame],
    writer_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Materialize the result of ``build_df``, then delete its intermediate results and shuffle files."""
    sc = spark.sparkContext
    outer_scope_dir = sc.getLocalProperty(_SCOPE_FOLDER)
    with temporary_settings(spark, _SHUFFLE_CLEANUP_SETTINGS), scratch_scope(spark):
        rows = build_df()
        sc.setLocalProperty(_SCOPE_FOLDER, outer_scope_dir)
        return materialize(rows, writer_options)


def observe(
    rows: DataFrame, metrics: Mapping[str, str]
) -> tuple[DataFrame, Observation]:
    """Attach named SQL aggregates that are computed while ``rows`` is written, without an extra pass."""
    observation = Observation()
    columns = [expr(f"{aggregate} AS {name}") for name, aggregate in metrics.items()]
    return rows.observe(observation, *columns), observation


def materialize_with_metrics(
    rows: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and return the result with the values of the given SQL aggregates."""
    observed, observation = observe(rows, metrics)
    return materialize(observed), observation.get


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: Mapping[str, str]
) -> DataFrame:
    """Create a single-partition DataFrame from a few control rows, without using Python workers."""
    rows_json = json.dumps(
        [dict(zip(columns, row)) for row in rows],
        default=lambda value: value.isoformat(),
    )
    fields = ", ".join(f"{name}: {data_type}" for name, data_type in columns.items())
    parsed = from_json(lit(rows_json), f"array<struct<{fields}>>", {"mode": "FAILFAST"})
    return spark.range(1, numPartitions=1).select(inline(parsed))


def broadcast_object[T](spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast a bounded-size instance of one of this package's classes, and return a getter for tasks to call."""
    broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: cloudpickle.loads(broadcast.value)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
