"""Document shingling and exact pairwise Jaccard comparison within a bounded block of documents."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyroute.llm.words import Words, extend_hash, hash_strings, lengths_to_offsets

# Maximum number of shingle columns per chunk when multiplying a block's incidence matrix.
_MAX_CHUNK_COLUMNS = 4096


@dataclass(frozen=True)
class JaccardSimilarity:
    """Match near-duplicate texts whose ``words``-word shingle sets have at least ``percent``% Jaccard similarity."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 50 <= self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the threshold must lie between 50 and 100 percent"
            )

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text shorter than the shingle size produces a single shingle. A text with no words produces none.
        """
        words = Words.of(texts)
        # Zero-pad between texts so that short ones still fill a shingle.
        padding = self.words - 1
        offsets = lengths_to_offsets(words.counts + padding)
        padded_hashes = np.zeros(offsets[-1] + padding, np.uint64)
        padded_hashes[np.arange(len(words.codes)) + padding * words.rows()] = (
            hash_strings(words.distinct)[words.codes]
        )
        shingles = padded_hashes[: offsets[-1]]
        for shift in range(1, self.words):
            shingles = extend_hash(shingles, padded_hashes[shift : offsets[-1] + shift])
        sizes = np.where(words.counts > 0, np.maximum(words.counts - padding, 1), 0)
        return [
            _distinct(shingles[start : start + size])
            for start, size in zip(offsets, sizes)
        ]

    def links(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return a boolean adjacency matrix of the pairs that meet the threshold. All sets must be non-empty."""
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        shingles = np.concatenate(shingle_sets)
        order = np.argsort(shingles)
        set_ids = np.repeat(np.arange(len(shingle_sets)), sizes)[order]
        is_duplicate = np.diff(shingles[order]) == 0
        equals_prev = np.insert(is_duplicate, 0, False)
        equals_next = np.append(is_duplicate, False)
        is_shared = equals_prev | equals_next
        set_ids = set_ids[is_shared]
        columns = np.cumsum(~equals_prev[is_shared]) - 1

        intersections = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
        for chunk_start in range(0, columns.max(initial=-1) + 1, _MAX_CHUNK_COLUMNS):
            low, high = np.searchsorted(
                columns, [chunk_start, chunk_start + _MAX_CHUNK_COLUMNS]
            )
            incidence = np.zeros(
                (len(shingle_sets), columns[high - 1] - chunk_start + 1), np.float32
            )
            incidence[set_ids[low:high], columns[low:high] - chunk_start] = 1
            intersections += (incidence @ incidence.T).astype(np.int64)
        return 100 * intersections >= self.percent * (
            sizes[:, None] + sizes - intersections
        )


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
