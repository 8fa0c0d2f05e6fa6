"""An LSH forest (Bawa, Condie and Ganesan, 2005) implemented by sorting MinHash signatures.

Each tree reads the signature from a different offset and is stored as a range-sorted list of those labels.
Sets that share a prefix form a bucket. Buckets are split on longer prefixes until they are small, so dense
parts of the corpus are searched deeper than sparse ones. A set's candidates are the other sets in its bucket
and its two neighbours in sort order, which share its longest prefix. The candidate count is linear in the
number of sets, however many are similar. This omits some pairs in oversized buckets, so all sets in those
buckets are also reported for an exact search.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import substring

from tallyroute.llm.words import to_binary_array, lengths_to_offsets
from tallyroute.runtime import materialize

# Acceptable probability that two sets exactly at the threshold share no bucket in any tree.
FALSE_NEGATIVE_RATE = 1e-5
# Drop a candidate if its signature agreement is more than this many standard deviations below the threshold.
MARGIN_STDDEVS = 4.5

_TREE_BYTES = 2
_CANDIDATE_SCHEMA = "a long, b long, depth long, key binary"


@dataclass(frozen=True)
class Forest:
    """An LSH forest whose buckets start at ``min_depth`` one-byte labels and split while above ``leaf_size`` sets."""

    threshold: float
    trees: int
    min_depth: int
    max_depth: int = 14
    leaf_size: int = 4

    @classmethod
    def for_threshold(cls, threshold: float) -> "Forest":
        """Size a forest so a pair at the threshold collides in about a third of trees and random pairs rarely do."""
        depth = max(
            (depth for depth in range(5, 11) if threshold**depth >= 0.3), default=5
        )
        return cls(
            threshold,
            math.ceil(
                math.log(FALSE_NEGATIVE_RATE) / math.log1p(-min(threshold**depth, 0.9))
            ),
            depth,
        )

    @property
    def labels(self) -> int:
        return self.trees * self.min_depth

    def signatures(self, shingle_sets: list[np.ndarray]) -> pa.Array:
        """Compute each set's signature, with one byte per MinHash value. Empty sets get all zeros."""
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        non_empty = np.flatnonzero(sizes)
        shingles = np.concatenate(shingle_sets).astype(np.uint32)
        starts = lengths_to_offsets(sizes)[non_empty]
        permuted = np.empty_like(shingles)
        minhashes = np.zeros((len(shingle_sets), self.labels), np.uint32)
        for i, multiplier in enumerate(
            np.random.RandomState(0).randint(2**32, size=self.labels, dtype=np.uint32)
        ):
            minhashes[non_empty, i] = np.minimum.reduceat(
                np.multiply(shingles, multiplier | 1, out=permuted), starts
            )
        labels = (minhashes * np.uint32(0x9E3779B1) >> 24).astype(np.uint8)
        return to_binary_array(
            labels.ravel(), np.arange(len(shingle_sets) + 1) * self.labels
        )

    def candidates(self, sketches: DataFrame) -> DataFrame:
        """Return pairs (``a``, ``b``) that may meet the threshold, given (``node``, ``signature``) rows.

        ``closeness`` is the sum of shared prefix lengths over the trees that produced the pair. A self-pair
        flags a set in an oversized bucket, which may have further matches among the other flagged sets.
        """
        labels = f"substring(concat(signature, signature), tree * {self.min_depth} + 1, {self.max_depth})"
        entries = sketches.selectExpr(
            "node", "signature", f"explode(sequence(0, {self.trees - 1})) AS tree"
        ).selectExpr(
            "node",
            f"concat(unhex(lpad(hex(tree), {2 * _TREE_BYTES}, '0')), {labels}) AS key",
        )
        sorted_entries = entries.repartitionByRange("key", "node").sortWithinPartitions(
            "key", "node"
        )
        scan_results = materialize(
            sorted_entries.mapInArrow(self._scan, _CANDIDATE_SCHEMA)
        )
        # Rescan the few entries at partition boundaries so that pairs spanning partitions are not missed.
        boundaries = (
            scan_results.where("key IS NOT NULL")
            .selectExpr("a AS node", "key")
            .distinct()
        )
        sorted_boundaries = boundaries.repartition(
            substring("key", 1, _TREE_BYTES)
        ).sortWithinPartitions("key", "node")
        pairs = scan_results.union(
            sorted_boundaries.mapInArrow(self._scan, _CANDIDATE_SCHEMA)
        ).where("key IS NULL")
        pairs = pairs.groupBy("a", "b").agg(F.sum("depth").alias("closeness"))
        for side in ("a", "b"):
            pairs = pairs.join(
                sketches.selectExpr(
                    f"node AS {side}", f"signature AS {side}_signature"
                ),
                side,
            )
        return pairs.mapInArrow(self._screen, "a long, b long, closeness long")

    def neighbours(
        self, keys: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the indices of candidate pairs in the sorted keys, with each pair's common prefix length in labels."""
        prefix_matches = np.logical_and.accumulate(keys[1:] == keys[:-1], axis=1)
        adjacent_lcp = prefix_matches.sum(axis=1) - _TREE_BYTES
        lcp_by_distance = {1: adjacent_lcp}
        for distance in range(2, self.leaf_size + 1):
            lcp_by_distance[distance] = np.minimum(
                lcp_by_distance[distance - 1][:-1], adjacent_lcp[distance - 1 :]
            )
        # If leaf_size + 1 entries share a prefix, all of them need a deeper bucket.
        bucket_depths = np.full(len(keys), self.min_depth)
        overflow_depths = lcp_by_distance.pop(self.leaf_size)
        for shift in range(self.leaf_size + 1):
            depth_slice = bucket_depths[shift : shift + len(overflow_depths)]
            np.maximum(depth_slice, overflow_depths + 1, out=depth_slice)
        for distance, depths in lcp_by_distance.items():
            indices = np.flatnonzero(
                depths
                >= (self.min_depth if distance == 1 else bucket_depths[: len(depths)])
            )
            yield indices, indices + distance, depths[indices]

    def crowded(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the sorted keys whose bucket at ``min_depth`` has more than ``leaf_size`` sets."""
        prefixes = keys[:, : _TREE_BYTES + self.min_depth]
        starts = np.flatnonzero(
            (prefixes[self.leaf_size :] == prefixes[: -self.leaf_size]).all(axis=1)
        )
        return np.unique(starts[:, None] + np.arange(self.leaf_size + 1))

    def _scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a sorted partition's candidate pairs, then its boundary entries (the only rows with a non-null key)."""
        head = tail = None
        for batch in batches:
            batch = batch if tail is None else pa.concat_batches([tail, batch])
            if head is None or len(head) < self.leaf_size:
                head = batch[: self.leaf_size]
            tail = batch[-self.leaf_size :]
            nodes = batch["node"].to_numpy()
            keys = _to_byte_matrix(batch["key"])
            oversized = self.crowded(keys)
            for left, right, depths in (
                *self.neighbours(keys),
                (oversized, oversized, np.zeros_like(oversized)),
            ):
                a = np.minimum(nodes[left], nodes[right])
                b = np.maximum(nodes[left], nodes[right])
                yield pa.record_batch(
                    {
                        "a": a,
                        "b": b,
                        "depth": depths,
                        "key": pa.nulls(len(a), pa.binary()),
                    }
                )
        if head is not None:
            boundaries = pa.concat_batches([head, tail])
            nulls = pa.nulls(len(boundaries), pa.int64())
            yield pa.record_batch(
                {
                    "a": boundaries["node"],
                    "b": nulls,
                    "depth": nulls,
                    "key": boundaries["key"],
                }
            )

    def _screen(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        min_agreement = self.threshold - MARGIN_STDDEVS * math.sqrt(
            self.threshold * (1 - self.threshold) / self.labels
        )
        for batch in batches:
            agreement = (
                _to_byte_matrix(batch["a_signature"])
                == _to_byte_matrix(batch["b_signature"])
            ).mean(axis=1)
            yield batch.select(["a", "b", "closeness"]).filter(
                agreement >= min_agreement
            )


def _to_byte_matrix(values: pa.Array) -> np.ndarray:
    """Convert equal-length binary values to a byte matrix with one row per value."""
    return np.frombuffer(
        b"".join(values.to_numpy(zero_copy_only=False)), np.uint8
    ).reshape(len(values), -1)
