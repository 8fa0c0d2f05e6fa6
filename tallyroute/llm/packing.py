"""Pack documents into fixed-length training sequences by concatenating and splitting them.

The first pass tokenizes each partition and records each document's offset within it. A prefix sum over
the per-partition token counts makes those offsets global. The second pass splits at every multiple of the
sequence length. Token data is never shuffled, and only the final sequence can be short.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    expr,
    sort_array,
    struct,
    zeroifnull,
)

from tallyroute.llm.tokenizing import CachingTokenizer
from tallyroute.llm.words import to_binary_array, split_batches_by_size
from tallyroute.runtime import materialize

# Token ids are stored as little-endian unsigned 32-bit integers.
TOKEN_ID_BYTES = 4


def pack_documents(
    docs_df: DataFrame, tokenizer_path: str, end_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Tokenize documents and split them at sequence boundaries, returning one row per document segment.

    Columns: ``doc_id``, ``start`` (token offset within the document), ``length``, ``ids`` (binary),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (within the sequence). ``end_id`` is appended to every document,
    so a null or empty text takes one token. Duplicate rows are each packed, and ``doc_id`` may be null. Documents
    are packed in input order, which is fixed by materializing the first pass.
    ``tokenizer_path`` is a ``tokenizers`` file on the driver; it is broadcast to the executors.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    tokenized_df = materialize(_tokenize(docs_df, tokenizer_path, end_id))
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    partition_offsets_df = (
        tokenized_df.groupBy("part")
        .agg(F.sum("doc_tokens").alias("tokens"))
        .select(
            "part",
            zeroifnull(F.sum("tokens").over(preceding_window)).alias("part_start"),
        )
    )
    # The offsets table has one row per partition, so it is small enough to broadcast.
    positioned_df = tokenized_df.join(
        broadcast(partition_offsets_df), "part"
    ).selectExpr(
        "*",
        "part_start + before AS first",
        "part_start + before + doc_tokens - 1 AS last",
    )
    return (
        positioned_df.selectExpr(
            "*",
            f"explode(sequence(first DIV {sequence_length}, last DIV {sequence_length})) AS sequence_id",
        )
        .withColumn(
            "start", expr(f"greatest(sequence_id * {sequence_length} - first, 0)")
        )
        .withColumn("offset", expr(f"(first + start) % {sequence_length}"))
        .withColumn(
            "length", expr(f"least(doc_tokens - start, {sequence_length} - offset)")
        )
        .withColumn(
            "ids",
            expr(
                f"substring(ids, int(start * {TOKEN_ID_BYTES} + 1), int(length * {TOKEN_ID_BYTES}))"
            ),
        )
        .select(
            "doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"
        )
    )


def assemble_sequences(
    segments_df: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Concatenate segments into (``sequence_id``, ``n_tokens``, ``ids``, ``boundaries``) for a training data loader.

    A short sequence is padded to ``sequence_length``, unless its length is a power of two.
    """
    segment = struct("offset", "doc_id", "start", "length", "ids")
    sequences_df = segments_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(segment)).alias("pieces"),
    )
    concat_ids_expr = "aggregate(pieces.ids, X'', (ids, more) -> concat(ids, more))"
    padded_bytes_expr = f"if(bit_count(n_tokens) = 1, int(n_tokens), {sequence_length}) * {TOKEN_ID_BYTES}"
    return sequences_df.selectExpr(
        "sequence_id",
        "n_tokens",
        f"rpad({concat_ids_expr}, {padded_bytes_expr}, X'{pad_id.to_bytes(TOKEN_ID_BYTES, 'little').hex()}') AS ids",
        "transform(pieces, piece -> struct(piece.offset, piece.doc_id, piece.start, piece.length)) AS boundaries",
    )


def _tokenize(docs_df: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    tokenizer_json_bc = docs_df.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer, batch_offset = None, 0
        for batch in split_batches_by_size(batches):
            tokenizer = tokenizer or CachingTokenizer(tokenizer_json_bc.value)
            ids, offsets = tokenizer.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": to_binary_array(ids, offsets),
                    "doc_tokens": np.diff(offsets),
                    "part": np.full(len(batch), TaskContext.get().partitionId()),
                    "before": batch_offset + offsets[:-1],
                }
            )
            batch_offset += len(ids)

    schema = "doc_id long, ids binary, doc_tokens long, part long, before long"
    return docs_df.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
        tokenize_partition, schema
    )
