"""Exact counts of n-grams of every length in encoded documents, using a single shuffle.

The few n-grams frequent enough to skew a shuffle group (the heavy hitters) form the trunk and are counted map-side.
Every other n-gram belongs to a branch, keyed by its shortest suffix outside the trunk. All occurrences of a branch
are shuffled to the same group, which counts all of its n-grams. The trunk is chosen by sampling, which does not
affect the resulting counts.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyroute.llm.parcels import (
    GROUP_ROWS,
    PARCEL_COLUMNS,
    ShuffleBlockCodec,
    map_block_groups,
    choose_num_groups,
    choose_int_dtype,
    append_driver_blocks,
)
from tallyroute.llm.symbol_strings import (
    ABSENT,
    StringIndex,
    ngrams_to_columns,
    hash_branches,
    key_column_names,
    ngram_lengths,
    build_long_schema,
    columns_to_matrix,
    truncate_to_suffix,
    iter_symbol_batches,
    sliding_windows,
)
from tallyroute.llm.words import concat_ranges
from tallyroute.runtime import broadcast_object

# Approximate minimum count and share of all tokens for a trunk n-gram. The share bounds the trunk's size.
TRUNK_COUNT = GROUP_ROWS // 16
TRUNK_SHARE = 5e-6
_SAMPLE_HITS = 16


@dataclass(frozen=True)
class Trunk:
    """Heavy-hitter n-grams and all their suffixes (``strings``), with exact ``counts`` over ``tokens`` tokens."""

    strings: np.ndarray
    counts: np.ndarray
    index: StringIndex
    tokens: int

    @classmethod
    def of(
        cls,
        encoded_df: DataFrame,
        num_tokens: int,
        max_length: int,
        symbol_dtype: DTypeLike,
    ) -> "Trunk":
        """Find and count the heavy-hitter n-grams of up to ``max_length`` symbols in encoded documents."""
        ngrams = _estimate_frequent_ngrams(
            encoded_df, max_length, max(TRUNK_COUNT, TRUNK_SHARE * num_tokens)
        ).astype(symbol_dtype)
        index = StringIndex.of(ngrams)
        num_ngrams = ngrams.shape[1]
        get_index = broadcast_object(encoded_df.sparkSession, index)

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            trunk_index = get_index()
            counts = np.zeros(num_ngrams, np.int64)
            for _, symbols, _ in iter_symbol_batches(batches):
                suffix_ids = trunk_index.suffixes(sliding_windows(symbols, max_length))
                np.add.at(
                    counts, suffix_ids.take(np.flatnonzero(suffix_ids != ABSENT)), 1
                )
            yield pa.record_batch(
                {"number": np.flatnonzero(counts), "count": counts[counts > 0]}
            )

        (counts,) = sum_by_index(
            encoded_df.mapInArrow(count_partition, "number long, count long"),
            num_ngrams,
        )
        return cls(ngrams, counts, index, num_tokens)

    def listing(self, groups: int = 1, turn: int = 0) -> ShuffleBlockCodec:
        """Return the codec for rows holding an n-gram's symbols followed by one count per suffix length."""
        max_length = len(self.strings)
        return ShuffleBlockCodec(
            [self.strings.dtype] * max_length
            + [choose_int_dtype(self.tokens)] * max_length,
            groups,
            turn,
        )


def count_ngrams(encoded_df: DataFrame, trunk: Trunk, min_count: int) -> DataFrame:
    """Return n-grams seen at least ``min_count`` times, as ``trunk.listing`` blocks with their length as ``turn``."""
    spark = encoded_df.sparkSession
    max_length = len(trunk.strings)
    get_trunk = broadcast_object(spark, trunk)
    codec = ShuffleBlockCodec(
        [np.int16, *[trunk.strings.dtype] * max_length],
        choose_num_groups(spark, trunk.tokens),
    )

    def iter_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        trunk_index = get_trunk().index
        for _, symbols, _ in iter_symbol_batches(batches):
            ngrams = sliding_windows(symbols, max_length)
            depths = trunk_index.depths(ngrams)
            in_branch, hashes = hash_branches(ngrams, depths)
            positions = np.flatnonzero(in_branch)
            yield hashes.take(positions), [
                column.take(positions) for column in (depths, *ngrams)
            ]

    def count_group(blocks: Iterator[dict]) -> Iterator[pa.RecordBatch]:
        depths, *ngrams = codec.unpack(blocks)
        return _pack_ngram_counts(
            get_trunk(), _count_branch_ngrams(ngrams, depths, min_count)
        )

    occurrences_df = encoded_df.mapInArrow(
        lambda batches: codec.pack(iter_occurrences(batches)), PARCEL_COLUMNS
    )
    trunk_ngrams = trunk.strings[:, trunk.counts >= min_count]
    by_length = (
        trunk_ngrams[:, ngram_lengths(trunk_ngrams) == length]
        for length in range(1, max_length + 1)
    )
    trunk_blocks = _pack_ngram_counts(
        trunk, ((ngrams, np.zeros_like(ngrams)) for ngrams in by_length)
    )
    return append_driver_blocks(
        map_block_groups(occurrences_df, count_group, PARCEL_COLUMNS), trunk_blocks
    )


def sum_by_index(parts: DataFrame, size: int) -> np.ndarray:
    """Group by the first column, ``number``, and collect the other columns' sums. ``number`` must be below ``size``."""
    value_columns = parts.columns[1:]
    aggregated = (
        parts.groupBy("number")
        .agg(*(F.sum(name).alias(name) for name in value_columns))
        .toArrow()
    )
    values = columns_to_matrix(aggregated, value_columns)
    sums = np.zeros((len(value_columns), size), values.dtype)
    sums[:, aggregated["number"].to_numpy()] = values
    return sums


def _estimate_frequent_ngrams(
    encoded_df: DataFrame, max_length: int, min_count: float
) -> np.ndarray:
    """Sample token positions to estimate which n-grams occur at least ``min_count`` times."""
    key_columns = key_column_names(max_length)
    sample_rate = min(_SAMPLE_HITS / min_count, 1)

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for _, symbols, _ in iter_symbol_batches(batches):
            ngrams = sliding_windows(symbols, max_length)[
                :,
                rng.integers(
                    len(symbols), size=rng.binomial(len(symbols), sample_rate)
                ),
            ]
            suffixes = [
                truncate_to_suffix(ngrams[:, ngram_lengths(ngrams) >= length], length)
                for length in range(1, max_length + 1)
            ]
            yield pa.record_batch(ngrams_to_columns(np.hstack(suffixes)))

    sample_counts_df = (
        encoded_df.mapInArrow(sample_partition, build_long_schema(key_columns))
        .groupBy(key_columns)
        .count()
    )
    return columns_to_matrix(
        sample_counts_df.where(col("count") >= _SAMPLE_HITS).toArrow(), key_columns
    )


def _pack_ngram_counts(
    trunk: Trunk, by_length: Iterable[tuple[np.ndarray, np.ndarray]]
) -> Iterator[pa.RecordBatch]:
    """Pack n-grams and their suffix counts by length, filling in the counts of suffixes that are in the trunk."""
    for length, (ngrams, counts) in enumerate(by_length, 1):
        suffix_ids = trunk.index.suffixes(ngrams)
        counts = np.where(
            suffix_ids != ABSENT, np.append(trunk.counts, 0)[suffix_ids], counts
        )
        yield from trunk.listing(turn=length).pack(
            [(np.zeros(ngrams.shape[1], int), [*ngrams, *counts])]
        )


def _count_branch_ngrams(
    ngrams: list[np.ndarray], depths: np.ndarray, min_count: int
) -> Iterator[tuple]:
    """Yield, per length, the suffixes longer than ``depths`` that meet ``min_count``, with their own suffix counts."""
    active_indices = np.arange(len(depths), dtype=choose_int_dtype(len(depths)))
    node_ids = np.zeros_like(active_indices)
    suffix_counts = np.zeros((len(ngrams), 1), np.int64)
    for lag, column in enumerate(ngrams):
        # The n-grams are already sorted by suffix, so a stable sort on one more symbol makes equal ones adjacent.
        symbols, order = _stable_sort(column.take(active_indices) if lag else column)
        active_indices, node_ids = (
            (active_indices.take(order), node_ids.take(order))
            if lag
            else (order.astype(active_indices.dtype), node_ids)
        )
        is_boundary = np.ones(len(active_indices) + 1, bool)
        is_boundary[1:-1] = (symbols[1:] != symbols[:-1]) | (
            node_ids[1:] != node_ids[:-1]
        )
        boundaries = np.flatnonzero(is_boundary)
        run_starts = boundaries[:-1]
        counts = np.diff(boundaries)
        # Within a group, an n-gram is never more frequent than its suffix, so infrequent suffixes can be pruned.
        frequent_runs = np.flatnonzero(
            (counts >= min_count) & (symbols.take(run_starts) != ABSENT)
        )
        run_starts = run_starts.take(frequent_runs)
        counts = counts.take(frequent_runs)
        representatives, suffix_counts = active_indices.take(
            run_starts
        ), suffix_counts.take(node_ids.take(run_starts), axis=1)
        suffix_counts[lag] = counts
        output_indices = np.flatnonzero(depths.take(representatives) <= lag)
        full_ngrams = np.stack(
            [
                symbol_column.take(representatives.take(output_indices))
                for symbol_column in ngrams
            ]
        )
        yield truncate_to_suffix(full_ngrams, lag + 1), suffix_counts.take(
            output_indices, axis=1
        )
        active_indices = active_indices.take(concat_ranges(run_starts, counts))
        node_ids = np.repeat(
            np.arange(len(frequent_runs), dtype=node_ids.dtype), counts
        )


def _stable_sort(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted symbols and their original indices. Sorting both as one integer is faster than ``argsort``."""
    index_bits = len(symbols).bit_length()
    packed = np.left_shift(symbols, index_bits, dtype=np.int64)
    packed |= np.arange(len(symbols), dtype=choose_int_dtype(len(symbols)))
    packed.sort()
    sorted_symbols = np.right_shift(packed, index_bits, out=np.empty_like(symbols))
    packed &= (1 << index_bits) - 1
    return sorted_symbols, packed
