"""Helpers for reading and sampling documents, building row keys and selecting rows by key."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    min_by,
    struct,
    xxhash64,
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def text_or_empty() -> Column:
    return coalesce("text", lit("")).alias("text")


def row_key() -> Column:
    """Return a compact, non-null row key that distinguishes texts even when their ids are null or duplicated."""
    return concat_ws(
        ":", col("doc_id").cast("string"), F.hex(xxhash64(text_or_empty()))
    ).alias("row_key")


def hash_sample(
    df: DataFrame, hash_col: Column, sample_size: int, total_rows: int
) -> DataFrame:
    """Return the ``sample_size`` rows, out of ``total_rows``, with the lowest 64-bit hash ``hash_col``.

    A scan-level filter keeps about twice the sample size, so the final top-k stays small for any partition count.
    """
    fraction = min(1.0, (2 * sample_size + 100) / max(total_rows, 1))
    return (
        df.where(hash_col <= int(fraction * 2**64) - 2**63 - 1)
        .orderBy(hash_col)
        .limit(sample_size)
    )


def select_rows_by_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one unmodified row of ``docs`` for each ``row_key`` in ``keys_df``.

    Among rows with the same id and text, keep the one whose other columns sort first when cast to a string.
    """
    tiebreaker = struct(
        *(col(f"`{name}`") for name in docs.columns if name != "text")
    ).cast("string")
    keyed_df = docs.select(
        row_key(), tiebreaker.alias("others"), struct("*").alias("row")
    )
    deduped_df = keyed_df.groupBy("row_key").agg(min_by("row", "others").alias("row"))
    return deduped_df.join(keys_df.select("row_key"), "row_key", "left_semi").select(
        "row.*"
    )
