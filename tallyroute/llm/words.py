"""Vectorized word splitting and hashing for use within a Spark task."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Approximate amount of text processed at a time, which bounds task memory regardless of Spark's batch size.
MAX_SLICE_BYTES = 2 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = MAX_SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so each slice holds at most ``size`` bytes of ``column`` plus one value."""
    for batch in batches:
        lengths = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        )
        starts = np.unique((np.cumsum(lengths) - lengths) // size, return_index=True)[1]
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack ``values`` into an Arrow binary array with one element per offset range."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    array = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )
    return array.cast(pa.binary())


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def extend_hash(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Extend each 64-bit sequence hash by one element. The hash is order-sensitive."""
    mixed = hashes * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += next_values
    return mixed


@dataclass(frozen=True)
class Words:
    """Flattened, dictionary-encoded words of a batch of texts: ``codes`` index into the ``distinct`` words."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Lowercase ASCII letters and split on ASCII whitespace. Null texts produce no words."""
        word_lists = pc.ascii_split_whitespace(
            pc.ascii_trim_whitespace(pc.ascii_lower(texts.fill_null("")))
        )
        words = word_lists.flatten()
        counts = pc.list_value_length(word_lists).to_numpy().astype(np.int64)
        is_nonempty = pc.binary_length(words).to_numpy() > 0
        if not is_nonempty.all():
            words = words.filter(is_nonempty)
            counts = counts * is_nonempty[lengths_to_offsets(counts)[:-1]]
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)

    def rows(self) -> np.ndarray:
        """Return the row index of each word's source text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)
