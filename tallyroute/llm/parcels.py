"""Store and group large numbers of narrow rows, such as one per word of a corpus.

Shuffles and JVM-to-Python transfers are dominated by per-row overhead. To reduce it, each task serializes its rows
for a group into a single compressed value, a shuffle block, and Spark stores and shuffles those blocks.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame, SparkSession

from tallyroute.llm.words import to_binary_array, lengths_to_offsets
from tallyroute.runtime import get_shuffle_partitions

# Approximate number of rows a task processes at a time. Larger inputs increase the group count, not the group size.
GROUP_ROWS = 1 << 20

PARCEL_COLUMNS = "group int, turn int, rows int, bytes long, data binary"

Columns = Sequence[np.ndarray | pa.Array]


@dataclass(frozen=True)
class ShuffleBlockCodec:
    """Encode and decode rows with numeric columns of ``types``, plus a trailing string column if ``with_text``.

    Rows are partitioned into ``groups`` groups. Each group receives its blocks in ascending ``turn`` order.
    """

    types: Sequence[DTypeLike]
    groups: int = 1
    turn: int = 0
    with_text: bool = False

    def pack(
        self, parts: Iterable[tuple[np.ndarray, Columns]]
    ) -> Iterator[pa.RecordBatch]:
        """Encode (keys, columns) pairs as blocks. A row's group is its key modulo the number of groups."""
        dtypes = [np.min_scalar_type(self.groups), *self.types]
        cast_parts = (
            [
                *map(np.asarray, [keys % self.groups, *columns], dtypes),
                *columns[len(self.types) :],
            ]
            for keys, columns in parts
        )
        for batch in batch_by_row_count(cast_parts, lambda part: len(part[0])):
            group_ids, *columns = zip(*batch)
            group_ids = np.concatenate(group_ids)
            order = np.argsort(group_ids, kind="stable")
            texts = (
                pa.concat_arrays(columns.pop()).take(order) if self.with_text else None
            )
            yield self._wrap(
                np.bincount(group_ids),
                [np.concatenate(column)[order] for column in columns],
                texts,
            )

    def unpack(self, blocks: Iterable[dict]) -> Columns:
        """Decode blocks and return their concatenated columns."""
        codec = pa.Codec("zstd")
        dtypes = [*self.types, *[np.int32] * self.with_text]
        row_width, blocks = sum(np.dtype(dtype).itemsize for dtype in dtypes), list(
            blocks
        )
        offsets = lengths_to_offsets([block["rows"] for block in blocks])
        text_bytes = bytearray()
        planes = np.empty((row_width, offsets[-1]), np.uint8)
        for block, start, end in zip(blocks, offsets, offsets[1:]):
            payload = codec.decompress(block["data"], block["bytes"], asbytes=True)
            numeric_size = row_width * (end - start)
            planes[:, start:end] = np.frombuffer(
                payload, np.uint8, numeric_size
            ).reshape(row_width, -1)
            text_bytes += payload[numeric_size:]
        columns = [np.empty(offsets[-1], dtype) for dtype in dtypes]
        for target, plane in zip(
            (target for column in columns for target in _byte_planes(column)), planes
        ):
            target[:] = plane
        if self.with_text:
            columns[-1] = to_binary_array(
                np.frombuffer(text_bytes, np.uint8), lengths_to_offsets(columns[-1])
            ).view(pa.string())
        return columns

    def read(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        """Decode stored blocks into columns, one block at a time."""
        return (self.unpack([block]) for block in _iter_shuffle_blocks(batches))

    def stream(self, blocks: Iterable[dict]) -> Iterator[Columns]:
        """Decode any number of blocks into columns, in batches of bounded size."""
        return map(self.unpack, batch_by_row_count(blocks, itemgetter("rows")))

    def _wrap(
        self, sizes: np.ndarray, columns: list[np.ndarray], texts: pa.Array | None
    ) -> pa.RecordBatch:
        """Build one compressed block per non-empty group from columns sorted by group."""
        codec = pa.Codec("zstd", 1)
        offsets = lengths_to_offsets(sizes)
        nonempty_groups = np.flatnonzero(sizes)
        text_bytes, text_offsets = b"", np.zeros_like(offsets)
        if texts is not None:
            columns.append(pc.binary_length(texts).to_numpy())
            text_bytes, text_offsets = (
                texts.buffers()[2].to_pybytes(),
                lengths_to_offsets(columns[-1])[offsets],
            )
        # Store bytes of equal significance contiguously (byte stream split) to improve compression.
        planes = np.stack(
            [plane for column in columns for plane in _byte_planes(column)]
        )
        numeric_chunks = (
            np.ascontiguousarray(planes[:, offsets[group] : offsets[group + 1]])
            for group in nonempty_groups
        )
        text_chunks = (
            text_bytes[text_offsets[group] : text_offsets[group + 1]]
            for group in nonempty_groups
        )
        payloads = map(b"".join, zip(numeric_chunks, text_chunks))
        return pa.record_batch(
            {
                "group": nonempty_groups.astype(np.int32),
                "turn": np.full(len(nonempty_groups), self.turn, np.int32),
                "rows": sizes[nonempty_groups].astype(np.int32),
                "bytes": (sizes * len(planes) + np.diff(text_offsets))[nonempty_groups],
                "data": pa.array(
                    [codec.compress(payload, asbytes=True) for payload in payloads],
                    pa.binary(),
                ),
            }
        )


def choose_num_groups(spark: SparkSession, rows: float) -> int:
    return max(get_shuffle_partitions(spark), math.ceil(rows / GROUP_ROWS))


def choose_int_dtype(highest: int) -> DTypeLike:
    return np.int32 if highest <= np.iinfo(np.int32).max else np.int64


def map_block_groups(
    blocks_df: DataFrame,
    func: Callable[[Iterator[dict]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Shuffle blocks by group and apply ``func`` to an iterator over each group's blocks."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, group_blocks in groupby(
            _iter_shuffle_blocks(batches), itemgetter("group")
        ):
            yield from func(group_blocks)

    return (
        blocks_df.repartition("group")
        .sortWithinPartitions("group", "turn")
        .mapInArrow(process_partition, schema)
    )


def append_driver_blocks(
    blocks_df: DataFrame, driver_batches: Iterable[pa.RecordBatch]
) -> DataFrame:
    """Append a bounded number of blocks encoded on the driver."""
    if batches := list(driver_batches):
        return blocks_df.union(
            blocks_df.sparkSession.createDataFrame(
                pa.Table.from_batches(batches)
            ).coalesce(1)
        )
    return blocks_df


def batch_by_row_count[T](
    items: Iterable[T], get_row_count: Callable[[T], int]
) -> Iterator[list[T]]:
    """Yield the items in order, in batches of about GROUP_ROWS rows."""
    batch, num_rows = [], 0
    for item in items:
        batch.append(item)
        num_rows += get_row_count(item)
        if num_rows >= GROUP_ROWS:
            yield batch
            batch, num_rows = [], 0
    if num_rows:
        yield batch


def _iter_shuffle_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for metadata, data in zip(
            batch.drop_columns("data").to_pylist(), batch["data"]
        ):
            yield {**metadata, "data": data.as_buffer()}


def _byte_planes(column: np.ndarray) -> np.ndarray:
    """Return a view in which row ``i`` holds byte ``i`` of every value."""
    return column.view(np.uint8).reshape(-1, column.itemsize).T
