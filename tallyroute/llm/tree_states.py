"""Select the contexts that become suffix tree states and compute each n-gram's score contribution.

A context is tested only against its suffixes, so all contexts of a branch are evaluated in one shuffle group,
co-located with their continuations. Trunk contexts are evaluated first, from statistics aggregated over all tasks.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame

from tallyroute.llm.parcels import (
    PARCEL_COLUMNS,
    ShuffleBlockCodec,
    map_block_groups,
    choose_num_groups,
    append_driver_blocks,
)
from tallyroute.llm.string_counts import Trunk, sum_by_index
from tallyroute.llm.symbol_strings import (
    ABSENT,
    StringIndex,
    select_at_length,
    hash_branches,
    ngram_lengths,
)
from tallyroute.llm.words import extend_hash
from tallyroute.runtime import broadcast_object

# Maps symbols and their counts to unigram (empty-context) probabilities.
RootProbabilityFn = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Storage groups for the n-grams of a fitted tree.
JOINED, BROADCAST = range(2)

_SUM_COLUMNS = ("followers", "listed", "logs", "expected")


@dataclass(frozen=True)
class TreeGrowthConfig:
    """Hyperparameters for growing a suffix tree.

    Contexts have up to ``max_context`` words. A context is retained if its count times its Kullback-Leibler
    divergence from its suffix, in nats, exceeds ``evidence`` * (number of listed continuations + 1).
    Its counts are smoothed with ``smoothing`` pseudo-counts from its suffix's distribution.
    N-grams reaching ``broadcast_share`` of the training tokens are broadcast instead of joined; scores are unaffected.
    """

    max_context: int = 3
    broadcast_share: float = 5e-6
    min_count: int = 3
    evidence: float = 3.0
    smoothing: float = 20.0


class _Continuations(NamedTuple):
    """Each n-gram's context index, count, and probability of its last symbol given the context's suffix."""

    contexts: np.ndarray
    counts: np.ndarray
    expected: np.ndarray

    def sums(self, start_index: int, num_contexts: int) -> np.ndarray:
        """Aggregate the divergence test statistics per context, skipping contexts before ``start_index``."""
        contexts, counts, expected = (
            values[self.contexts >= start_index] for values in self
        )
        terms = (None, counts, counts * np.log(counts / expected), expected)
        return np.array(
            [np.bincount(contexts, values, num_contexts) for values in terms], float
        )


class _Contexts:
    """A suffix-closed set of contexts. ``steps`` and ``backoffs`` are populated for those retained as states."""

    def __init__(
        self,
        ngrams: np.ndarray,
        counts: np.ndarray,
        root_fn: RootProbabilityFn,
        config: TreeGrowthConfig,
    ):
        self.strings = ngrams
        self.seen = counts
        self.root = root_fn
        self.growth = config
        self.index = StringIndex.of(ngrams)
        self.backoffs = np.zeros(len(counts))
        self.steps = np.zeros(len(counts), np.int32)

    def followed_by(self, ngrams: np.ndarray, counts: np.ndarray) -> "_Contexts":
        """Return a copy with more contexts appended, preserving the existing backoffs and steps."""
        combined = _Contexts(
            np.hstack([self.strings, ngrams]),
            np.append(self.seen, counts),
            self.root,
            self.growth,
        )
        combined.backoffs[: len(self.seen)], combined.steps[: len(self.seen)] = (
            self.backoffs,
            self.steps,
        )
        return combined

    def followers(
        self, ngrams: np.ndarray, counts: np.ndarray, length: int
    ) -> _Continuations:
        """Build continuations for n-grams with this context length. All shorter contexts must be evaluated first."""
        *suffix_indices, context_indices = self.index.suffixes(ngrams[1 : length + 1])
        expected = self.root(ngrams[0], counts[0])
        for contexts, suffix_counts in zip(suffix_indices, counts[1:]):
            expected = self.chances(_Continuations(contexts, suffix_counts, expected))
        return _Continuations(context_indices, counts[length], expected)

    def chances(self, continuations: _Continuations) -> np.ndarray:
        (contexts, counts, expected), smoothing = continuations, self.growth.smoothing
        smoothed = (counts + smoothing * expected) / (self.seen[contexts] + smoothing)
        return np.where(self.steps[contexts] > 0, smoothed, expected)

    def settle(self, stats: np.ndarray, length: int) -> np.ndarray:
        """Run the divergence test on contexts of this length that have continuations; return the retained indices."""
        candidates = np.flatnonzero(stats[0])
        smoothing = self.growth.smoothing
        (num_continuations, listed, log_sum, expected), total = (
            stats[:, candidates],
            self.seen[candidates],
        )
        other = total - listed
        other_expected = np.maximum(1 - expected, np.finfo(float).eps)
        divergence = (
            log_sum
            - listed * np.log(total)
            + other * np.log(np.maximum(other, 1) / (total * other_expected))
        )
        is_retained = divergence > self.growth.evidence * (num_continuations + 1)
        states = candidates[is_retained]
        self.backoffs[states] = np.log10(
            (other / other_expected + smoothing) / (total + smoothing)
        )[is_retained]
        self.steps[states] = length - self.steps[
            self.index.suffixes(self.strings[: length - 1, states])
        ].sum(axis=0)
        return states


def build_tree_codec(symbol_type: DTypeLike, width: int) -> ShuffleBlockCodec:
    """Build the codec for rows of probability, lift, backoff and step, followed by the n-gram's symbols."""
    return ShuffleBlockCodec(
        [float, float, float, np.int16, *[symbol_type] * width], groups=2
    )


def grow_tree(
    counts_df: DataFrame,
    trunk: Trunk,
    root_fn: RootProbabilityFn,
    config: TreeGrowthConfig,
    is_common: Callable,
) -> DataFrame:
    """Build ``build_tree_codec`` blocks of common or score-affecting n-grams from materialized ``count_ngrams`` output.

    An n-gram has one row with its lift as a continuation, and another with its backoff and step if it is a state.
    Unused fields are 0. Rows where ``is_common(ngrams, counts)`` go to the BROADCAST group and also carry a probability.
    """
    spark = counts_df.sparkSession
    width = len(trunk.strings)
    trunk_contexts = _Contexts(trunk.strings, trunk.counts, root_fn, config)
    counts_codec = trunk.listing()
    for length in range(
        1, min(ngram_lengths(trunk.strings).max(initial=0), config.max_context) + 1
    ):
        trunk_contexts.settle(
            _sum_trunk_continuations(counts_df, counts_codec, trunk_contexts, length),
            length,
        )

    get_trunk = broadcast_object(spark, trunk_contexts)
    tree_codec = build_tree_codec(trunk.strings.dtype, width)
    # Each n-gram is shuffled twice, and its counts make it twice as wide as a single occurrence.
    num_groups = choose_num_groups(
        spark, 4 * counts_df.selectExpr("zeroifnull(sum(rows))").first()[0]
    )
    shuffle_codec = ShuffleBlockCodec([bool, *counts_codec.types], num_groups)

    def build_rows(
        ngrams: np.ndarray,
        counts: np.ndarray,
        probability=0.0,
        lift=0.0,
        backoff=0.0,
        step=0,
    ) -> tuple:
        common_mask = is_common(ngrams, counts)
        selected = np.flatnonzero(common_mask | (lift != 0) | (step > 0))
        columns = np.broadcast_arrays(
            probability * common_mask, lift, backoff, step, *ngrams
        )
        return np.where(common_mask[selected], BROADCAST, JOINED), [
            column[selected] for column in columns
        ]

    def build_state_rows(contexts: _Contexts, states: np.ndarray) -> tuple:
        values = {"backoff": contexts.backoffs[states], "step": contexts.steps[states]}
        return build_rows(
            contexts.strings.take(states, axis=1), contexts.seen[states], **values
        )

    def assign_shuffle_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        index = get_trunk().index
        for columns in counts_codec.read(batches):
            ngrams = np.stack(columns[:width])
            if ngrams[-1, 0] == ABSENT:
                in_branch, hashes = hash_branches(ngrams, index.depths(ngrams))
                yield hashes[in_branch], [
                    column[in_branch] for column in (in_branch, *columns)
                ]
            if ngram_lengths(ngrams[:, 0]) > 1:
                in_branch, hashes = hash_branches(ngrams[1:], index.depths(ngrams[1:]))
                # Trunk contexts are broadcast, so their continuations can be distributed across all groups.
                hashes = np.where(
                    in_branch, hashes, extend_hash(hashes, ngrams[0].astype(np.uint64))
                )
                yield hashes, [np.zeros(len(hashes), bool), *columns]

    def evaluate_branches(blocks: Iterator[dict]) -> Iterator[tuple]:
        (is_context, *columns), local_trunk = shuffle_codec.unpack(blocks), get_trunk()
        ngrams = np.stack(columns[:width])
        counts = np.stack(columns[width:], dtype=np.int64)
        lengths = ngram_lengths(ngrams)
        contexts = local_trunk.followed_by(
            ngrams.compress(is_context, axis=1),
            select_at_length(counts, lengths)[is_context],
        )
        for length in range(1, width):
            indices = np.flatnonzero(~is_context & (lengths == length + 1))
            continuation_ngrams = ngrams.take(indices, axis=1)
            continuations = contexts.followers(
                continuation_ngrams, counts.take(indices, axis=1), length
            )
            yield build_state_rows(
                contexts,
                contexts.settle(
                    continuations.sums(len(local_trunk.seen), len(contexts.seen)),
                    length,
                ),
            )
            probabilities = contexts.chances(continuations)
            lifts = (
                np.log10(probabilities / continuations.expected)
                - contexts.backoffs[continuations.contexts]
            )
            yield build_rows(
                continuation_ngrams, continuations.counts, probabilities, lifts
            )

    shuffle_blocks = counts_df.mapInArrow(
        lambda batches: shuffle_codec.pack(assign_shuffle_keys(batches)), PARCEL_COLUMNS
    )
    branch_blocks = map_block_groups(
        shuffle_blocks,
        lambda blocks: tree_codec.pack(evaluate_branches(blocks)),
        PARCEL_COLUMNS,
    )
    return append_driver_blocks(
        branch_blocks,
        tree_codec.pack(
            [build_state_rows(trunk_contexts, np.flatnonzero(trunk_contexts.steps))]
        ),
    )


def _sum_trunk_continuations(
    counts_df: DataFrame, codec: ShuffleBlockCodec, trunk: _Contexts, length: int
) -> np.ndarray:
    """Aggregate continuation statistics for the trunk contexts of the given length."""
    get_trunk, (width, num_contexts) = (
        broadcast_object(counts_df.sparkSession, trunk),
        trunk.strings.shape,
    )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        contexts, stats = get_trunk(), np.zeros((len(_SUM_COLUMNS), num_contexts))
        for columns in codec.read(batches):
            ngrams = np.stack(columns[:width])
            counts = np.stack(columns[width:], dtype=np.int64)
            stats += contexts.followers(ngrams, counts, length).sums(0, num_contexts)
        indices = np.flatnonzero(stats[0])
        yield pa.record_batch(
            {
                "number": indices,
                **{name: values[indices] for name, values in zip(_SUM_COLUMNS, stats)},
            }
        )

    schema = ", ".join(["number long", *(f"{name} double" for name in _SUM_COLUMNS)])
    return sum_by_index(
        counts_df.where(f"turn = {length + 1}").mapInArrow(aggregate_partition, schema),
        num_contexts,
    )
