"""Approximate nearest neighbour search with a permutation index (Amato and Savino's metric inverted file, 2008).

Each vector is represented by its nearest pivots, in order, and is added to the posting list of each of them.
A query scans the posting lists of its nearest pivots, ranks candidates by Spearman's footrule, and reranks the
best by exact distance. The index is hash-partitioned by id into shards of bounded size, each with its own posting
lists, so that neither popular pivots nor duplicate vectors cause skew.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    pmod,
    row_number,
    size,
    struct,
    xxhash64,
)

from tallyroute.llm.documents import hash_sample
from tallyroute.llm.saving import read_arrays, write_arrays
from tallyroute.llm.words import to_binary_array, lengths_to_offsets
from tallyroute.runtime import (
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
)

# Rows within this fraction of the maximum footrule distance are too similar to rank by it, so all are reranked.
SIMILAR_FOOTRULE_THRESHOLD = 0.3

_SHARD_SCHEMA = "shard long, ids binary, vectors binary, slots array<binary>, positions array<binary>"
# Each shard row takes megabytes, so the Parquet writer must check its buffer size after every row.
_WIDE_ROW_PARQUET_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


@dataclass(frozen=True)
class IndexConfig:
    """Index settings: select ``pivots`` from a ``sample`` and index each vector under its ``prefix`` nearest pivots."""

    sample: int = 4096
    pivots: int = 1024
    prefix: int = 128
    shard_rows: int = 4096


@dataclass(frozen=True)
class PermutationIndex:
    """A sharded index over sampled ``pivots``. Each ``shards`` row holds a shard's ids, vectors and posting lists."""

    pivots: np.ndarray
    prefix: int
    shards: DataFrame

    @classmethod
    def build(
        cls, vectors_df: DataFrame, config: IndexConfig = IndexConfig()
    ) -> "PermutationIndex":
        """Build an index over all valid (``vec_id``, ``embedding``) rows.

        A row is skipped if its id is null, or its vector is null, is all zeros, has a null or non-finite
        component, or does not have the most common dimension (ties go to the largest dimension).
        """
        valid_df = _filter_valid_vectors(vectors_df)
        dim_counts_df = valid_df.groupBy(size("vector").alias("length")).count()
        dim, num_rows = dim_counts_df.orderBy(
            desc("count"), desc("length")
        ).first() or (1, 0)
        valid_df = valid_df.where(size("vector") == dim)
        sample_df = hash_sample(
            valid_df, xxhash64("vec_id", "vector"), config.sample, num_rows
        )
        sample = [row.vector for row in sample_df.collect() or valid_df.take(1)]
        pivots = _select_kmeans_pp_pivots(
            np.array(sample).reshape(len(sample), dim), config.pivots
        )
        prefix_len = min(config.prefix, len(pivots))

        def build_shard(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("vec_id")
            vectors = _to_matrix(shard["vector"].combine_chunks())
            nearest_pivots = _find_nearest_pivots(vectors, pivots, prefix_len).ravel()
            row_indices, positions = np.divmod(
                np.argsort(nearest_pivots, kind="stable"), prefix_len
            )
            posting_offsets = lengths_to_offsets(
                np.bincount(nearest_pivots, minlength=len(pivots))
            )
            list_offsets = [0, len(pivots)]
            return pa.table(
                {
                    "shard": shard["shard"][:1],
                    "ids": [shard["vec_id"].to_numpy().tobytes()],
                    "vectors": [vectors.tobytes()],
                    "slots": pa.ListArray.from_arrays(
                        list_offsets,
                        to_binary_array(row_indices.astype(np.int32), posting_offsets),
                    ),
                    "positions": pa.ListArray.from_arrays(
                        list_offsets,
                        to_binary_array(positions.astype(np.int16), posting_offsets),
                    ),
                }
            )

        shard_id = pmod(
            xxhash64("vec_id"), max(1, math.ceil(num_rows / config.shard_rows))
        )
        shards_df = (
            valid_df.distinct()
            .withColumn("shard", shard_id)
            .groupBy("shard")
            .applyInArrow(build_shard, _SHARD_SCHEMA)
        )
        return cls(
            pivots, prefix_len, materialize(shards_df, _WIDE_ROW_PARQUET_OPTIONS)
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory. Pivots are written last, so an interrupted save cannot be loaded."""
        self.shards.write.options(**_WIDE_ROW_PARQUET_OPTIONS).parquet(f"{path}/shards")
        sizes = [self.prefix, *self.pivots.shape]
        write_arrays(
            self.shards.sparkSession,
            f"{path}/pivots",
            pivots=self.pivots.ravel(),
            sizes=sizes,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PermutationIndex":
        arrays = read_arrays(spark, f"{path}/pivots")
        prefix_len, *shape = arrays["sizes"].to_pylist()
        return cls(
            arrays["pivots"].to_numpy().reshape(shape),
            prefix_len,
            spark.read.parquet(f"{path}/shards"),
        )

    def search(
        self,
        queries_df: DataFrame,
        k: int = 10,
        rerank_share: float = 0.08,
        block_queries: int = 1024,
    ) -> DataFrame:
        """Return each query's top ``k`` by Euclidean distance: ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Queries are validated as in ``build`` and never match their own id. Ties go to the smaller id. An id with
        several vectors is scored by the nearest one. Each shard reranks the rows that are very similar to
        the query, plus a further ``rerank_share`` of its rows (at least ``20 * k``). A share of 1 makes the search
        exact. Queries are grouped into blocks, and each block is searched against every shard.
        """
        valid_df = (
            _filter_valid_vectors(queries_df)
            .where(size("vector") == self.pivots.shape[1])
            .distinct()
        )
        valid_df, metrics = materialize_with_metrics(valid_df, queries="count(*)")
        num_blocks = max(1, math.ceil(metrics["queries"] / block_queries))
        blocks = valid_df.groupBy(
            pmod(xxhash64("vec_id"), num_blocks).alias("block")
        ).agg(collect_list(struct("vec_id", "vector")).alias("queries"))
        max_shard_id = self.shards.agg(F.max("shard")).first()[0] or 0
        pivots, prefix_len = self.pivots, self.prefix

        def probe_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
            batches = (
                _search_shard(
                    shard.to_pylist()[0], block, pivots, prefix_len, k, rerank_share
                )
                if len(shard)
                else []
            )
            return pa.Table.from_batches(
                batches,
                pa.schema({"query_id": "int64", "vec_id": "int64", "score": "double"}),
            )

        cogroup_keys = ["shard", "block"]
        num_partitions = get_shuffle_partitions(queries_df.sparkSession)
        shards = self.shards.selectExpr(
            "*", f"explode(sequence(0L, {num_blocks - 1})) AS block"
        )
        blocks = blocks.selectExpr(
            "*", f"explode(sequence(0L, {max_shard_id})) AS shard"
        )
        shards, blocks = (
            df.repartition(num_partitions, *cogroup_keys).groupBy(cogroup_keys)
            for df in (shards, blocks)
        )
        candidates_df = shards.cogroup(blocks).applyInArrow(
            probe_shard, "query_id long, vec_id long, score double"
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return candidates_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).where(col("rank") <= k)


def _search_shard(
    shard: dict,
    block: pa.Table,
    pivots: np.ndarray,
    prefix_len: int,
    k: int,
    rerank_share: float,
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` neighbours within one shard for each query in a block."""
    if not len(block):
        return
    ids = np.frombuffer(shard["ids"], np.int64)
    vectors = np.frombuffer(shard["vectors"]).reshape(len(ids), -1)
    posting_lists = [np.frombuffer(buffer, np.int32) for buffer in shard["slots"]]
    positions = [np.frombuffer(buffer, np.int16) for buffer in shard["positions"]]
    posting_counts = np.array([len(postings) for postings in posting_lists])
    num_to_rerank = max(20 * k, math.ceil(rerank_share * len(ids)))

    queries = block["queries"][0].values
    query_vectors = _to_matrix(queries.field("vector"))
    for query_id, query_vector, query_pivots in zip(
        queries.field("vec_id").to_numpy(),
        query_vectors,
        _find_nearest_pivots(query_vectors, pivots, prefix_len).tolist(),
    ):
        # Disjoint prefixes have distance prefix_len * (prefix_len + 1). Each shared pivot reduces that distance.
        query_positions = np.repeat(
            np.arange(prefix_len, dtype=np.int16), posting_counts[query_pivots]
        )
        reductions = prefix_len - np.maximum(
            query_positions,
            np.concatenate([positions[pivot] for pivot in query_pivots]),
        )
        row_indices = np.concatenate([posting_lists[pivot] for pivot in query_pivots])
        footrule = prefix_len * (prefix_len + 1) - 2 * np.bincount(
            row_indices, reductions, len(ids)
        ).astype(np.int64)

        eligible_rows = np.flatnonzero(ids != query_id)
        num_similar = np.count_nonzero(
            footrule <= SIMILAR_FOOTRULE_THRESHOLD * prefix_len * (prefix_len + 1)
        )
        candidates = np.sort(footrule[eligible_rows] * len(ids) + eligible_rows)[
            : num_similar + num_to_rerank
        ] % len(ids)
        distances = np.sqrt(np.square(vectors[candidates] - query_vector).sum(axis=1))
        ranking = np.lexsort((ids[candidates], distances))
        ranking = ranking[
            np.sort(np.unique(ids[candidates][ranking], return_index=True)[1])[:k]
        ]
        yield pa.record_batch(
            {
                "query_id": np.full(len(ranking), query_id),
                "vec_id": ids[candidates][ranking],
                "score": distances[ranking],
            }
        )


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    typed_df = vectors_df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    )
    # Spark orders NaN above infinity, so the comparison also rejects NaN.
    return typed_df.where("""vec_id IS NOT NULL AND exists(vector, part -> part <> 0)
        AND forall(vector, part -> part IS NOT NULL AND abs(part) < double('inf'))""")


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _select_kmeans_pp_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Sample pivots in proportion to their squared distance from the nearest existing pivot (k-means++ seeding).

    Uniform sampling would give a cluster of near-duplicates so many pivots that they fill all nearby vectors' prefixes.
    """
    pivot_indices = []
    weights = np.ones(len(sample))
    rng = np.random.RandomState(0)
    while len(pivot_indices) < num_pivots and weights.any():
        pivot_indices.append(rng.choice(len(sample), p=weights / weights.sum()))
        sq_distances = np.square(sample - sample[pivot_indices[-1]]).sum(axis=1)
        weights = (
            np.minimum(weights, sq_distances)
            if len(pivot_indices) > 1
            else sq_distances
        )
    return sample[pivot_indices]


def _find_nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray, prefix_len: int
) -> np.ndarray:
    # Centre on the pivots' median to avoid losing floating-point precision when comparing distances.
    centre = np.median(pivots, axis=0)
    vectors = vectors - centre
    pivots = pivots - centre
    return np.argsort(np.square(pivots).sum(axis=1) - 2 * vectors @ pivots.T, axis=1)[
        :, :prefix_len
    ]
