"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. Each batch is aggregated to one row per digest,
and new digests are found with a sort-merge anti-join and appended. Only the batch's digests are shuffled,
never the index. Everything runs in the JVM.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, sha2, unhex

from tallyroute.files import HadoopPath
from tallyroute.llm.documents import select_rows_by_key, row_key, text_or_empty
from tallyroute.operators.joins import lookup_join
from tallyroute.runtime import materialize, scratch_path, get_shuffle_partitions


class DigestIndex:
    """Persistent mapping from the SHA-256 of each text seen so far to the id of its canonical row.

    ``path`` may contain an index from an earlier session. The number of ``buckets`` is fixed when the index is
    created and defaults to the session's shuffle partition count. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        path = HadoopPath(spark, path).qualified()
        bucket_count_file = HadoopPath(spark, f"{path}/_buckets")
        if not bucket_count_file.exists():
            bucket_count_file.create_text(str(buckets or get_shuffle_partitions(spark)))
        self._spark = spark
        self._buckets = int(bucket_count_file.read_text())
        self._table = f"digest_index_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
        escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self._table} (digest BINARY, keep_id BIGINT) USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {self._buckets} BUCKETS LOCATION '{escaped_path}'"""
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "DigestIndex":
        """Create an empty index in shared scratch space that is deleted when the application exits."""
        path = scratch_path(spark, "digests")
        index = cls(spark, path)
        HadoopPath(spark, path).discard_at_exit()
        return index

    def read(self) -> DataFrame:
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table).hint("merge")

    def unseen(self, entries_df: DataFrame) -> DataFrame:
        return entries_df.join(self.read(), "digest", "left_anti")

    def add(self, entries_df: DataFrame) -> None:
        """Append the (``digest``, ``keep_id``) entries not yet indexed. Entries must be distinct. Safe to retry."""
        bucketed_df = entries_df.select("digest", "keep_id").repartition(
            self._buckets, "digest"
        )
        self.unseen(bucketed_df).write.insertInto(self._table)


def mark_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Add a batch to the index and map each input row to the canonical row for its text.

    Columns: ``doc_id``, ``keep_id``, ``group_size`` (rows in this batch with the same text), ``kept`` and
    ``text_sha256``. Texts are compared verbatim, with null treated as empty. An already indexed text keeps its
    canonical row. Otherwise the largest id is kept, and a null id only if there is no other. Duplicate rows are
    each counted and reported. Reprocessing a batch is idempotent, and an empty batch is a no-op.
    """
    return _index_and_mark_duplicates(docs, index).drop("row_key")


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` keeps, with all input columns. Duplicate rows appear once."""
    return select_rows_by_key(
        docs, _index_and_mark_duplicates(docs, index).where("kept")
    )


def _index_and_mark_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    digests_df = materialize(
        docs.select(
            "doc_id", row_key(), unhex(sha2(text_or_empty(), 256)).alias("digest")
        )
    )
    groups_df = digests_df.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    # Materialize to avoid skew: Spark would join a small index before grouping and shuffle all copies to one task.
    groups_df = materialize(groups_df)
    index.add(groups_df)
    canonical_df = groups_df.drop("keep_id").join(index.read(), "digest")
    return lookup_join(digests_df, canonical_df, ["digest"]).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AS kept",
        "lower(hex(digest)) AS text_sha256",
        "row_key",
    )
