"""Near-duplicate detection with LSH forest candidate generation and exact verification on full shingle sets.

1. Documents with identical shingle sets are collapsed into one node.
2. Clusters are the connected components of the forest's candidate pairs, plus the edges that an exact prefix filter
   finds among sets in oversized buckets. Only the texts of clustered nodes are processed further.
3. Each cluster is compared exactly, in blocks of bounded size. The cluster's most central text (the hub) is
   replicated to every block, which connects a large group of near duplicates in one linear pass.
4. In multi-block clusters, nodes not connected to the hub are resolved exactly: texts with too many unique
   shingles to match anything are pruned, and the rest are compared against every block.

Each comparison returns a spanning set of edges rather than all pairs, so components are exact within a cluster.
The probability of missing an edge depends only on its two signatures, however many other texts are similar.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    monotonically_increasing_id,
    struct,
)

from tallyroute.llm.documents import select_rows_by_key, row_key
from tallyroute.llm.lsh_forest import Forest
from tallyroute.llm.shingles import JaccardSimilarity
from tallyroute.llm.words import split_batches_by_size
from tallyroute.operators.components import (
    connected_components,
    local_connected_components,
)
from tallyroute.operators.joins import lookup_join
from tallyroute.runtime import (
    materialize,
    materialize_and_clean_up,
    materialize_with_metrics,
)


def mark_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_texts: int = 256,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (smallest id in its component) and ``kept``.

    Text is tokenized on ASCII whitespace, with A to Z lowercased. A null text, or one with no words, matches
    nothing. Rows are matched on text only, so ids need not be unique. ``component_id`` is null only if all ids in the
    component are null. ``block_texts`` sets how many texts a task compares at a time and does not affect the result.
    """
    rows = _assign_components(docs, similarity, block_texts)
    component_ids = rows.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return lookup_join(rows, component_ids, ["component"]).selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_texts: int = 256,
) -> DataFrame:
    """Keep exactly one row with the smallest id per ``mark_near_duplicates`` component, preserving all columns."""
    rows = _assign_components(docs, similarity, block_texts)
    first_row_key = expr(
        "min_by(row_key, struct(doc_id IS NULL, doc_id, row_key)) AS row_key"
    )
    return select_rows_by_key(docs, rows.groupBy("component").agg(first_row_key))


def _assign_components(
    docs: DataFrame, similarity: JaccardSimilarity, block_texts: int
) -> DataFrame:
    forest = Forest.for_threshold(similarity.percent / 100)
    sketches = materialize(
        _compute_sketches(docs, similarity, forest).withColumn(
            "node", monotonically_increasing_id()
        )
    )
    first_sketch = F.min(struct("node", "row_key", "n_shingles", "signature")).alias(
        "first"
    )
    unique_sketches = materialize(
        sketches.where("n_shingles > 0")
        .groupBy("digest")
        .agg(first_sketch)
        .select("digest", "first.*")
    )

    candidates = materialize(forest.candidates(unique_sketches))
    members = _cluster_candidates(
        docs, unique_sketches, candidates, similarity, block_texts
    )
    components = _compute_exact_components(members, similarity)

    labelled = unique_sketches.join(components, "node", "left").selectExpr(
        "digest", "coalesce(component, node) AS component"
    )
    rows = lookup_join(
        sketches.drop("signature"), labelled, ["digest"], spread_by=["node"]
    )
    return materialize(
        rows.selectExpr(
            "doc_id", "row_key", "n_shingles", "coalesce(component, node) AS component"
        )
    )


def _compute_sketches(
    docs: DataFrame, similarity: JaccardSimilarity, forest: Forest
) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Small batches keep the shingles in the CPU cache while all hash functions are applied.
        for batch in split_batches_by_size(batches, size=512 << 10):
            shingle_sets = similarity.sets(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "row_key": batch["row_key"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles.tobytes())
                        for shingles in shingle_sets
                    ],
                    "signature": forest.signatures(shingle_sets),
                }
            )

    schema = (
        "doc_id long, row_key string, n_shingles long, digest binary, signature binary"
    )
    return docs.select(col("doc_id").cast("long"), row_key(), "text").mapInArrow(
        sketch_batches, schema
    )


def _cluster_candidates(
    docs: DataFrame,
    sketches: DataFrame,
    candidates: DataFrame,
    similarity: JaccardSimilarity,
    block_texts: int,
) -> DataFrame:
    """Return ``cluster``, ``centrality``, ``text`` and ``load`` for each node with a candidate or prefix filter edge.

    ``load`` is the fraction of a block that the text occupies. A long text counts as several texts.
    """
    spark = docs.sparkSession
    nodes, metrics = materialize_with_metrics(
        candidates.selectExpr(
            "explode(array(a, b)) AS node", "closeness", "a = b AS crowded"
        )
        .groupBy("node")
        .agg(F.sum("closeness").alias("centrality"), F.max("crowded").alias("crowded"))
        .join(
            sketches.selectExpr(
                "node",
                "row_key",
                f"decimal(ceil(n_shingles / 4096)) / {block_texts} AS load",
            ),
            "node",
        ),
        crowded="count_if(crowded)",
    )
    # The node table grows with the corpus, so it is never broadcast. A shuffle hash join avoids sorting the texts.
    joined = docs.select(row_key(), "text").join(nodes.hint("shuffle_hash"), "row_key")
    texts = materialize_and_clean_up(
        spark, lambda: joined.drop("row_key").dropDuplicates(["node"])
    )
    edges = candidates.select("a", "b")
    if metrics["crowded"]:
        edges = edges.union(
            materialize_and_clean_up(
                spark,
                lambda: _build_prefix_filter_edges(texts.where("crowded"), similarity),
            )
        )
    clusters = connected_components(edges).withColumnRenamed("component", "cluster")
    return materialize_and_clean_up(
        spark, lambda: texts.drop("crowded").join(clusters.hint("shuffle_hash"), "node")
    )


def _build_prefix_filter_edges(
    texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Build edges (``a``, ``b``) that transitively connect every pair of nodes meeting the threshold.

    Such a pair shares at least the threshold fraction of each set. With shingles globally ordered by descending
    frequency, their last shared shingle is therefore at least that far into both sets. For each shingle, nodes that
    contain it at or past that position are linked to the smallest such node rather than pairwise. Shingles unique
    to one node sort last and produce no edges.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            shingle_sets = similarity.sets(batch["text"])
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            yield pa.record_batch(
                {
                    "node": np.repeat(batch["node"].to_numpy(), sizes),
                    "size": np.repeat(sizes, sizes),
                    "shingle": np.concatenate(shingle_sets).view(np.int64),
                }
            )

    shingles = materialize(
        texts.select("node", "text").mapInArrow(
            explode_shingles, "node long, size long, shingle long"
        )
    )
    shared_shingles = materialize(
        shingles.groupBy("shingle").count().where("count > 1")
    )
    rarest_shingles = materialize(
        lookup_join(shingles, shared_shingles, ["shingle"], "inner", spread_by=["node"])
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY node ORDER BY count DESC, shingle) AS place",
        )
        .where(f"100L * place >= {similarity.percent} * size")
        .select("node", "shingle")
    )
    anchors = materialize(
        rarest_shingles.groupBy("shingle").agg(F.min("node").alias("anchor"))
    )
    edges = lookup_join(
        rarest_shingles, anchors, ["shingle"], "inner", spread_by=["node"]
    )
    return (
        edges.where("anchor <> node").selectExpr("anchor AS a", "node AS b").distinct()
    )


def _compute_exact_components(
    members: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the ``component`` of each clustered ``node``, based on exact similarity."""
    clusters = materialize(
        members.groupBy("cluster").agg(
            expr("bigint(ceil(sum(load))) AS blocks"),
            expr("max_by(node, struct(centrality, node)) AS hub"),
        )
    )
    assigned = lookup_join(members, clusters, ["cluster"], spread_by=["node"])
    assigned = materialize(
        assigned.selectExpr("*", "pmod(xxhash64(node), blocks) AS cell")
    )
    hubs = assigned.where("blocks > 1 AND node = hub").select(
        "cluster", "hub", "node", "text"
    )
    hub_copies = lookup_join(
        assigned.where("blocks > 1").select("cluster", "cell").distinct(),
        hubs,
        ["cluster"],
        "inner",
    )
    # Blocks share only the hub and use it as its component's label, so labels are consistent across blocks.
    block_components = materialize(
        _compare_block_pairs(
            hub_copies.unionByName(assigned.select(hub_copies.columns)), similarity
        )
    )
    labelled = assigned.join(block_components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )

    multi_block_nodes = labelled.where("blocks > 1").selectExpr(
        "*", "component <> hub AS stray"
    )
    multi_block_nodes, metrics = materialize_with_metrics(
        multi_block_nodes, strays="count_if(stray)"
    )
    components = labelled.select("node", "component")
    if not metrics["strays"]:
        return components
    linkable = materialize(
        multi_block_nodes.join(
            _find_isolated_nodes(multi_block_nodes, similarity), "node", "left_anti"
        )
    )
    merged = connected_components(
        _compare_block_pairs(_build_unmatched_block_pairs(linkable), similarity).toDF(
            "a", "b"
        )
    )
    return lookup_join(
        components, merged.toDF("component", "merged"), ["component"]
    ).selectExpr("node", "coalesce(merged, component) AS component")


def _find_isolated_nodes(
    members: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return nodes that share too few shingles with the rest of their cluster combined to meet the threshold."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            shingle_sets = similarity.sets(batch["text"])
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            nodes = batch.select(["cluster", "node"]).append_column(
                "size", pa.array(sizes)
            )
            nodes = nodes.take(np.repeat(np.arange(len(shingle_sets)), sizes))
            exploded = pa.table(
                nodes.append_column(
                    "shingle", pa.array(np.concatenate(shingle_sets).view(np.int64))
                )
            )
            aggregations = [("node", "count"), ("node", "min"), ("size", "min")]
            partial_counts = exploded.group_by(
                ["cluster", "shingle"], use_threads=False
            ).aggregate(aggregations)
            yield from partial_counts.rename_columns(
                ["cluster", "shingle", "owners", "node", "size"]
            ).to_batches()

    texts = members.select("cluster", "node", "text")
    return (
        texts.mapInArrow(
            count_shingles,
            "cluster long, shingle long, owners long, node long, size long",
        )
        .groupBy("cluster", "shingle")
        .agg(
            F.sum("owners").alias("owners"),
            F.min("node").alias("node"),
            F.min("size").alias("size"),
        )
        .where("owners = 1")
        .groupBy("node", "size")
        .count()
        .where(f"100 * (size - count) < {similarity.percent} * size")
    )


def _build_unmatched_block_pairs(members: DataFrame) -> DataFrame:
    """Assign unmatched (``stray``) nodes to separate blocks and pair each with every block, one ``cell`` per pair.

    Each text uses its component label as its node id, so the comparison returns only new edges.
    """
    block_counts = members.groupBy("cluster").agg(
        expr("bigint(ceil(sum(if(stray, load, 0)))) AS stray_blocks"),
        expr("bigint(ceil(sum(if(stray, 0, load)))) AS core_blocks"),
    )
    block_id = "if(stray, pmod(xxhash64(node), stray_blocks), stray_blocks + pmod(xxhash64(node), core_blocks))"
    paired_block_ids = "sequence(0L, stray_blocks + if(stray, core_blocks, 0) - 1)"
    return (
        lookup_join(
            members,
            block_counts.where("stray_blocks > 0"),
            ["cluster"],
            "inner",
            spread_by=["node"],
        )
        .selectExpr(
            "*", f"{block_id} AS block", f"explode({paired_block_ids}) AS partner"
        )
        .withColumn(
            "cell",
            expr("greatest(block, partner) * stray_blocks + least(block, partner)"),
        )
        .selectExpr("cluster", "cell", "hub", "component AS node", "text")
    )


def _compare_block_pairs(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Per ``cluster`` and ``cell``, map each non-root ``node`` to its ``component`` root, preferring the hub."""

    def compare_cell(cell: pa.Table) -> pa.Table:
        cell = cell.take(
            np.lexsort((cell["node"], np.not_equal(cell["node"], cell["hub"])))
        )
        nodes = cell["node"].to_numpy()
        adjacency = similarity.links(similarity.sets(cell["text"].combine_chunks()))
        roots = nodes[
            local_connected_components(len(nodes), *np.nonzero(np.triu(adjacency, 1)))
        ]
        return pa.table(
            {"node": nodes[roots != nodes], "component": roots[roots != nodes]}
        )

    return texts.groupBy("cluster", "cell").applyInArrow(
        compare_cell, "node long, component long"
    )
