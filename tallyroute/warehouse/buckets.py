"""Bucketed Parquet I/O. Spark keeps bucketing metadata only in its catalog, so directories are registered there."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyroute.schemas import TableSpec


def write_buckets(df: DataFrame, path: str, column: str, num_buckets: int) -> None:
    with _external_table(df.sparkSession) as table_name:
        df.write.format("parquet").bucketBy(num_buckets, column).sortBy(
            column
        ).saveAsTable(table_name, path=path)


def read_buckets(
    spark: SparkSession, spec: TableSpec, paths: Sequence[str], num_buckets: int
) -> DataFrame:
    """Read identically bucketed directories as one DataFrame that needs no shuffle to join on the bucket column.

    The directories are registered as partitions of an external table whose name is derived from their paths.
    """
    table_name = f"{spec.name}_{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(paths)).hex}"
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {table_name} ({spec.ddl}, folder int) USING parquet PARTITIONED BY (folder)
        CLUSTERED BY ({spec.bucket_by}) INTO {num_buckets} BUCKETS LOCATION {_quote_sql_string(paths[0])}"""
    )
    partition_specs = (
        f"PARTITION (folder = {i}) LOCATION {_quote_sql_string(path)}"
        for i, path in enumerate(paths)
    )
    spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(partition_specs)}")
    return spark.table(table_name).drop("folder")


@contextmanager
def _external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. Dropping an external table keeps its files."""
    table_name = f"bucket_writer_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
