"""Shuffle integer columns as compressed messages when one Spark row per value is too expensive.

A row takes about 20 bytes on disk and a microsecond to shuffle. A value in a message takes little
more than its entropy, because each byte plane of a column is compressed separately.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from zstandard import ZstdCompressor, ZstdDecompressor

from firstspin.llm.tasks import Columns, map_partitions

MESSAGE_SCHEMA = "shard int, kind int, length int, origin int, planes array<array<binary>>, tally array<bigint>"

_BATCH_BYTES = 4 << 20
_ROW_BYTES = 200


class ShardMessage(NamedTuple):
    """Compressed columns sent to a ``shard``, ordered by ``kind``, ``length`` and ``origin``.

    ``tally`` holds a few uncompressed counters for Spark to aggregate.
    """

    shard: int
    kind: int
    length: int
    origin: int
    planes: list[list[bytes]]
    tally: Sequence[int] | None = None

    def columns(self) -> list[np.ndarray]:
        decompress = ZstdDecompressor().decompress
        columns = []
        for planes in self.planes:
            byte_planes = [
                np.frombuffer(decompress(plane), np.uint8) for plane in planes
            ]
            byte_matrix = np.zeros((len(byte_planes[0]), 8), np.uint8)
            for byte_index, byte_plane in enumerate(byte_planes):
                byte_matrix[:, byte_index] = byte_plane
            zigzag = byte_matrix.view("<u8").ravel()
            columns.append((zigzag >> 1).view(np.int64) ^ -(zigzag & 1).view(np.int64))
        return columns


def pack(*columns: np.ndarray) -> list[list[bytes]]:
    """Compress columns into message ``planes``. Columns may differ in length.

    Values are zigzag-encoded, so small magnitudes take the least space.
    """
    compress = ZstdCompressor(level=1).compress
    packed = []
    for column in columns:
        signed = column.astype(np.int64, copy=False)
        zigzag = (
            ((signed << 1) ^ (signed >> 63)).view(np.uint64).astype("<u8", copy=False)
        )
        byte_width = max(1, (int(zigzag.max(initial=0)).bit_length() + 7) // 8)
        byte_planes = zigzag.view(np.uint8).reshape(-1, 8).T[:byte_width]
        packed.append([compress(plane.copy()) for plane in byte_planes])
    return packed


def delta_encode(sorted_values: np.ndarray) -> np.ndarray:
    """Delta-encode sorted values for better compression. Decode with ``cumsum``."""
    return np.diff(sorted_values, prepend=0)


def group_indices_by_shard(shards: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(shard, indices)`` for each distinct shard, in ascending order."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    for indices in np.split(order, np.flatnonzero(np.diff(shards[order])) + 1):
        if len(indices):
            yield int(shards[indices[0]]), indices


def to_batches(messages: Iterable[ShardMessage]) -> Iterator[Columns]:
    """Group messages into batches of a few megabytes, with one row per message."""
    total_bytes = 0

    def assign_batch_id(message: ShardMessage) -> int:
        nonlocal total_bytes
        total_bytes += _ROW_BYTES + sum(
            len(plane) for column in message.planes for plane in column
        )
        return total_bytes // _BATCH_BYTES

    for _, batch in groupby(messages, assign_batch_id):
        yield dict(zip(ShardMessage._fields, map(list, zip(*batch))))


def from_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[ShardMessage]:
    for batch in batches:
        for row in range(len(batch)):
            yield ShardMessage(**batch.slice(row, 1).to_pylist()[0])


def map_shards(
    messages: DataFrame,
    func: Callable[[int, Iterator[ShardMessage]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each shard's sorted message stream and return the rows it produces."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard, received in groupby(from_batches(batches), attrgetter("shard")):
            yield from func(shard, received)

    shuffled = messages.repartition("shard").sortWithinPartitions(
        *ShardMessage._fields[:4]
    )
    return map_partitions(shuffled, process_partition, schema)


def map_shard_messages(
    messages: DataFrame,
    func: Callable[[int, Iterator[ShardMessage]], Iterable[ShardMessage]],
) -> DataFrame:
    """Run ``map_shards`` with a function that emits messages instead of rows."""
    return map_shards(
        messages,
        lambda shard, received: to_batches(func(shard, received)),
        MESSAGE_SCHEMA,
    )
