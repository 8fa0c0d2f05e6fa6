"""Exact word counts of a corpus."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroute.llm.words import Words, split_batches_by_size

# A task aggregates and flushes its partial counts once it has buffered this many rows.
MAX_BUFFERED_ROWS = 2_000_000


def word_counts(docs: DataFrame) -> DataFrame:
    """Return each ``word`` and its ``count``. Texts are split on ASCII whitespace and ASCII letters are lowercased."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenized = (
            Words.of(batch["text"]) for batch in split_batches_by_size(batches)
        )
        return combine_partial_counts(
            "word", ((words.distinct, np.bincount(words.codes)) for words in tokenized)
        )

    partial_counts = docs.select("text").mapInArrow(
        count_words, "word string, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def combine_partial_counts(
    key_column: str, partials: Iterable[tuple[pa.Array, np.ndarray]]
) -> Iterator[pa.RecordBatch]:
    """Combine (keys, counts) map-side in bounded memory. A key may still be emitted more than once."""
    buffer = []

    def flush() -> pa.RecordBatch:
        keys, counts = zip(*buffer)
        buffer.clear()
        encoded = pc.dictionary_encode(pa.concat_arrays(keys))
        totals = np.bincount(encoded.indices.to_numpy(), np.concatenate(counts)).astype(
            np.int64
        )
        return pa.record_batch({key_column: encoded.dictionary, "count": totals})

    for partial in partials:
        buffer.append(partial)
        if sum(len(keys) for keys, _ in buffer) >= MAX_BUFFERED_ROWS:
            yield flush()
    if buffer:
        yield flush()
