"""Connected components of an undirected graph of any diameter.

The graph is shrunk by randomised contraction (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020) until no edges remain: each node merges into the neighbour with the lowest
hash. An iteration is expected to remove at least a quarter of the nodes regardless of topology, so the
number of iterations is logarithmic. Before each one, every partition rewires its local components into
stars, like a map-side combiner. High-degree nodes only go through partial aggregations and salted joins.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallyroute.operators.joins import HotKeys, lookup_join
from tallyroute.runtime import materialize, materialize_with_metrics

# Iterations use fewer tasks as the graph shrinks, down to one per core.
EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (``node``, ``component``) labels for the graph with edges (``a``, ``b``).

    The label is one of the component's nodes. Nodes that only have self-loops are omitted.
    """
    edges, num_edges = _materialize_star_edges(_deduplicate_edges(edges), seed=0)
    parent_mappings = []
    while num_edges:
        num_partitions = max(
            edges.sparkSession.sparkContext.defaultParallelism,
            num_edges // EDGES_PER_TASK,
        )
        parent_mappings.append(
            materialize(
                _choose_parents(edges, seed=len(parent_mappings)).coalesce(
                    num_partitions
                )
            )
        )
        contracted = _deduplicate_edges(_contract_edges(edges, parent_mappings[-1]))
        edges, num_edges = _materialize_star_edges(
            contracted.coalesce(num_partitions), seed=len(parent_mappings)
        )
    if not parent_mappings:
        return edges.toDF("node", "component")

    labels = parent_mappings.pop().toDF("node", "component")
    for parents in reversed(parent_mappings):
        propagated = lookup_join(
            parents, labels.withColumnRenamed("node", "parent"), ["parent"]
        )
        labels = materialize(
            propagated.selectExpr("node", "coalesce(component, parent) AS component")
        )
    return labels


def local_connected_components(
    num_nodes: int, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to ``num_nodes - 1`` of an in-memory graph with the lowest node in their component."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _materialize_star_edges(edges: DataFrame, seed: int) -> tuple[DataFrame, int]:
    hashed = edges.selectExpr(
        "a", "b", f"xxhash64({seed}, a) AS a_hash", f"xxhash64({seed}, b) AS b_hash"
    )
    star_edges, metrics = materialize_with_metrics(
        hashed.mapInArrow(_rewire_as_stars, edges.schema), edges="count(*)"
    )
    return star_edges, metrics["edges"]


def _rewire_as_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Connect each node directly to the lowest-hash node reachable within the same batch."""
    for batch in batches:
        endpoints = pa.concat_arrays([batch["a"], batch["b"]])
        hash_order = np.argsort(np.concatenate([batch["a_hash"], batch["b_hash"]]))
        encoded = endpoints.take(hash_order).dictionary_encode()
        ranks = np.empty_like(hash_order)
        ranks[hash_order] = encoded.indices.to_numpy()
        roots = local_connected_components(len(encoded.dictionary), *np.split(ranks, 2))
        leaves = np.flatnonzero(roots != np.arange(len(roots)))
        yield pa.record_batch(
            {
                "a": encoded.dictionary.take(roots[leaves]),
                "b": encoded.dictionary.take(leaves),
            }
        )


def _choose_parents(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_endpoint = f"if(xxhash64({seed}, a) <= xxhash64({seed}, b), a, b)"
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_hash_endpoint} AS offer"
    )
    return candidates.groupBy("node").agg(
        expr(f"min_by(offer, xxhash64({seed}, offer)) AS parent")
    )


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    hot_keys = HotKeys(edges, ["a"], ["b"])
    for endpoint in ("a", "b"):
        edges = lookup_join(
            edges,
            parents.toDF(endpoint, f"{endpoint}_parent"),
            [endpoint],
            "inner",
            hot_keys=hot_keys,
        )
    return edges.selectExpr("a_parent AS a", "b_parent AS b")


def find_linked_groups(pairs: DataFrame) -> DataFrame:
    """Group members that are connected through shared links, given (``member``, ``link``) pairs.

    Returns each ``member`` of a group of two or more with ``group_id`` (the lowest member),
    ``group_members`` and ``group_links``. Each link adds edges to its lowest member only, not between all pairs.
    """
    links = materialize(
        pairs.groupBy("link").agg(
            expr("min(member) AS anchor"), expr("min(member) <> max(member) AS shared")
        )
    )
    edges = lookup_join(
        pairs.distinct(),
        links.where("shared"),
        ["link"],
        "inner",
        hot_keys=HotKeys(pairs),
    )
    members = connected_components(edges.selectExpr("member AS a", "anchor AS b"))
    link_counts = links.groupBy(col("anchor").alias("node")).count()
    group_stats = (
        members.join(link_counts, "node", "left")
        .groupBy("component")
        .agg(
            expr("min(node) AS group_id"),
            expr("count(*) AS group_members"),
            expr("sum(count) AS group_links"),
        )
    )
    members_with_stats = lookup_join(members, group_stats, ["component"], "inner")
    return members_with_stats.selectExpr(
        "node AS member", "group_id", "group_members", "group_links"
    )
