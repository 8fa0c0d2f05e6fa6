"""Utilities for n-grams of symbols (token IDs) in encoded documents.

Tables key an n-gram by its symbols in reverse order: ``s0`` is the last, ``s1`` the one before, and so on. Within
a task, these columns become the rows of a matrix, and an n-gram ends at its first ABSENT. Hashes are used only for
partitioning and prefiltering, never to decide whether two n-grams are equal.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tallyroute.llm.parcels import (
    PARCEL_COLUMNS,
    ShuffleBlockCodec,
    map_block_groups,
    choose_int_dtype,
)
from tallyroute.llm.words import extend_hash, lengths_to_offsets, split_batches_by_size

ABSENT = -1
# Special tokens take the lowest IDs, followed by common words and then all other words.
START, END, RARE, FIRST_WORD = range(4)

# Maximum number of 64-bit slots in a Bloom filter. Beyond this, more n-grams only raise the false positive rate.
SIEVE_CELLS = 1 << 21
_SIEVE_GROUPS = 64
# Process encoded documents in slices small enough for their derived arrays to fit in the CPU cache.
_SLICE_BYTES = 256 << 10


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter over hashes. It may return false positives, but never false negatives."""

    cells: np.ndarray

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        count: int,
        hash_batches: Callable[[Iterator], Iterable[np.ndarray]],
    ) -> "Sieve":
        """Build a filter from a DataFrame whose batches ``hash_batches`` maps to ``count`` hashes in total."""
        size = min(1 << (count // 4).bit_length(), SIEVE_CELLS)
        if count > 64 * size:
            return cls(~np.zeros(1, np.uint64))
        codec = ShuffleBlockCodec([np.uint64], min(size, _SIEVE_GROUPS))

        def build_shard(blocks: Iterator[dict]) -> Iterator[pa.RecordBatch]:
            shard = np.zeros(size // codec.groups, np.uint64)
            for (hashes,) in codec.stream(blocks):
                slots, masks = _bloom_slots_and_masks(hashes, size)
                np.bitwise_or.at(shard, slots // codec.groups, masks)
            yield pa.record_batch(
                {"first": slots[:1] % codec.groups, "cells": [shard.tobytes()]}
            )

        hashes_df = rows.mapInArrow(
            lambda batches: codec.pack(
                (hashes, [hashes]) for hashes in hash_batches(batches)
            ),
            PARCEL_COLUMNS,
        )
        bitset = np.zeros(size, np.uint64)
        for first_slot, shard in map_block_groups(
            hashes_df, build_shard, "first long, cells binary"
        ).collect():
            bitset[first_slot :: codec.groups] = np.frombuffer(shard, np.uint64)
        return cls(bitset)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        slots, masks = _bloom_slots_and_masks(hashes, len(self.cells))
        return self.cells[slots] & masks == masks


@dataclass(frozen=True)
class StringIndex:
    """An exact-match index for finding n-grams as suffixes of other n-grams.

    For each length, ``keys`` identify the suffixes of the indexed n-grams, and ``numbers`` map them to n-gram IDs.
    The keys cache their hash tables between lookups.
    """

    keys: tuple[pd.Index, ...]
    numbers: tuple[np.ndarray, ...]

    @classmethod
    def of(cls, ngrams: np.ndarray) -> "StringIndex":
        """Build an index that uses each n-gram's position as its ID. Duplicates resolve to a single ID."""
        lengths = ngram_lengths(ngrams)
        keys = []
        ngram_ids = []
        active_indices = np.arange(len(lengths))
        node_ids = 0
        num_nodes = 1
        for length, symbols in enumerate(ngrams, 1):
            node_ids, distinct_keys = pd.factorize(
                longer_keys(symbols.take(active_indices), node_ids, num_nodes)
            )
            num_nodes = len(distinct_keys)
            is_complete = lengths.take(active_indices) == length
            keys.append(pd.Index(distinct_keys))
            ngram_ids.append(np.full(num_nodes, ABSENT, np.int32))
            ngram_ids[-1][node_ids[is_complete]] = active_indices[is_complete]
            active_indices = active_indices[~is_complete]
            node_ids = node_ids[~is_complete]
        return cls(tuple(keys), tuple(ngram_ids))

    def suffixes(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the ID of each n-gram's suffix at each length, or ABSENT if that suffix is not indexed."""
        suffix_ids = np.full(ngrams.shape, ABSENT, np.int32)
        active_indices = np.arange(ngrams.shape[1])
        node_ids = 0
        num_nodes = 1
        for symbols, keys, ngram_ids, output_row in zip(
            ngrams, self.keys, self.numbers, suffix_ids
        ):
            node_ids = keys.get_indexer(
                longer_keys(symbols.take(active_indices), node_ids, num_nodes)
            )
            matched_indices = np.flatnonzero(node_ids != ABSENT)
            active_indices = active_indices.take(matched_indices)
            node_ids = node_ids.take(matched_indices)
            num_nodes = len(keys)
            output_row[active_indices] = ngram_ids.take(node_ids)
        return suffix_ids

    def depths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return, for each n-gram, the length up to which all of its suffixes are indexed."""
        return ngram_lengths(self.suffixes(ngrams))


def longer_keys(
    symbols: np.ndarray, suffix_ids: np.ndarray | int, size: int
) -> np.ndarray:
    """Build composite n-gram keys from first symbols and ``suffix_ids``, where ``size`` is the number of suffixes.

    A key is negative if its symbol is ABSENT.
    """
    return np.multiply(symbols, size, dtype=np.int64) + suffix_ids


def key_column_names(length: int) -> list[str]:
    return [f"s{lag}" for lag in range(length)]


def build_long_schema(column_names: Iterable[str]) -> str:
    return ", ".join(f"{name} long" for name in column_names)


def columns_to_matrix(
    rows: pa.RecordBatch | pa.Table, column_names: Iterable[str]
) -> np.ndarray:
    return np.stack([rows[name].to_numpy() for name in column_names])


def ngrams_to_columns(ngrams: np.ndarray) -> dict[str, np.ndarray]:
    return dict(
        zip(key_column_names(len(ngrams)), np.ascontiguousarray(ngrams, np.int64))
    )


def sliding_windows(symbols: np.ndarray, max_length: int) -> np.ndarray:
    """Return the longest n-gram of up to ``max_length`` symbols ending at each position."""
    return sliding_window_view(
        np.concatenate([np.full(max_length - 1, ABSENT, symbols.dtype), symbols]),
        len(symbols),
    )[::-1]


def ngram_lengths(ngrams: Iterable[np.ndarray]) -> np.ndarray:
    lengths, all_present = np.int16(0), True
    for symbols in ngrams:
        all_present = all_present & (symbols != ABSENT)
        lengths = lengths + all_present
    return lengths


def truncate_to_suffix(ngrams: np.ndarray, length: int) -> np.ndarray:
    """Return each n-gram's suffix of the given length, padded with ABSENT."""
    return np.where(np.arange(len(ngrams))[:, None] < length, ngrams, ABSENT)


def select_at_length(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Select each n-gram's full-length value from a matrix indexed by suffix length and n-gram."""
    return values[lengths - 1, np.arange(len(lengths))]


def hash_branches(
    ngrams: np.ndarray, depths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return whether each n-gram exceeds its depth and, if so, the hash of its branch (last depth + 1 symbols)."""
    hashes = ngrams[0].astype(np.uint64) + 1
    is_longer = ngrams[0] != ABSENT
    for lag, symbols in enumerate(ngrams[1:], 1):
        active_indices = np.flatnonzero(depths >= lag)
        prev_symbols = symbols.take(active_indices)
        hashes[active_indices] = extend_hash(
            hashes.take(active_indices), prev_symbols.astype(np.uint64)
        )
        is_longer[active_indices] = prev_symbols != ABSENT
    return is_longer & (depths < len(ngrams)), extend_hash(hashes, np.uint64(0))


def iter_symbol_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield size-bounded batches of encoded documents, each with its concatenated symbols and document offsets.

    Each document has 32-bit ``symbols`` ending in ABSENT, and a 64-bit replacement in ``patches`` for each RARE.
    """
    for batch in split_batches_by_size(batches, "symbols", _SLICE_BYTES):
        symbols = np.frombuffer(
            b"".join(batch["symbols"].to_numpy(zero_copy_only=False)), np.int32
        )
        patches = np.frombuffer(
            b"".join(batch["patches"].drop_null().to_numpy(zero_copy_only=False)),
            np.int64,
        )
        symbols = symbols.astype(choose_int_dtype(patches.max(initial=0)))
        symbols[np.flatnonzero(symbols == RARE)] = patches
        yield batch, symbols, lengths_to_offsets(
            pc.binary_length(batch["symbols"]).to_numpy() // 4
        )


def _bloom_slots_and_masks(
    hashes: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's slot index and two-bit mask. ``size``, the number of slots, must be a power of two."""
    one = np.uint64(1)
    return (hashes & (size - 1)).view(np.int64), one << (hashes >> 58) | one << (
        hashes >> 52 & 63
    )
