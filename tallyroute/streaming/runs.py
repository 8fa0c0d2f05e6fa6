"""Helpers to run a streaming job over all available data and to backfill it from stored tables."""

from collections.abc import Callable, Sequence
from functools import reduce
from threading import Lock

from pyspark.sql import DataFrame

from tallyroute.files import HadoopPath
from tallyroute.runtime import scratch_path, scratch_scope, temporary_settings
from tallyroute.warehouse.layers import Warehouse
from tallyroute.warehouse.tables import Batch

# Records can arrive arbitrarily late, so state cannot expire. RocksDB keeps it on disk instead of on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# A streaming query copies the session's settings when it starts, so they are overridden only during startup.
_QUERY_START_LOCK = Lock()


def process_available_batches(
    warehouse: Warehouse,
    job_name: str,
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, Batch], object],
    output_mode: str = "append",
) -> None:
    """Pass each available micro-batch of ``stream`` to ``batch_handler``, then stop.

    The checkpoint is stored in the warehouse under ``job_name``. After a failure, Spark replays the last
    batch with the same ``Batch`` identifier, which tables use to make writes idempotent.
    Intermediate results that ``batch_handler`` materializes are kept only for the duration of the batch.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope(spark):
            batch_handler(batch_df, Batch(f"{job_name} {query_id}", str(batch_id)))

    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/ops/checkpoints/{job_name}")
        .trigger(availableNow=True)
    )
    with _QUERY_START_LOCK, temporary_settings(spark, STATE_STORE_SETTINGS):
        query = writer.start()
    query.awaitTermination()


def backfill_stream(
    tables: Sequence[DataFrame],
    arrival_expr: str,
    job: Callable[..., None],
    runs: int = 2,
) -> None:
    """Backfill a streaming job from stored tables, with their rows unchanged.

    Rows are written in ``runs`` chunks of similar size, ordered by the numeric SQL expression ``arrival_expr``.
    After each chunk, ``job`` is called with one stream per table and resumes from its checkpoint.
    The landing directories are created here and deleted when the application exits.
    """
    spark = tables[0].sparkSession
    arrivals = reduce(
        DataFrame.union,
        (table.selectExpr(f"{arrival_expr} AS arrival") for table in tables),
    )
    percentiles = ", ".join(str(run / runs) for run in range(runs))
    bounds = (
        arrivals.selectExpr(
            f"percentile_approx(arrival, array({percentiles}), 100)"
        ).first()[0]
        or []
    )[1:]
    lower_filters = ["true", *(f"({arrival_expr}) > {bound}" for bound in bounds)]
    upper_filters = [
        *(
            f"({arrival_expr}) <= {bound} OR ({arrival_expr}) IS NULL"
            for bound in bounds
        ),
        "true",
    ]
    landing_paths = [scratch_path(spark, "landing") for _ in tables]
    for lower_filter, upper_filter in zip(lower_filters, upper_filters):
        for table, path in zip(tables, landing_paths):
            table.where(lower_filter).where(upper_filter).write.mode("append").parquet(
                path
            )
        job(
            *(
                spark.readStream.schema(table.schema).parquet(path)
                for table, path in zip(tables, landing_paths)
            )
        )
    for path in landing_paths:
        HadoopPath(spark, path).discard_at_exit()
