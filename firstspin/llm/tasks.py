"""Run vectorised Python over texts, in blocks whose size does not depend on the partitioning."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firstspin.runtime.shipping import ship_package

BLOCK_BYTES = 2 << 20
_SMALL_GROUP_BYTES = 1 << 18

Columns = Mapping[str, Any]


def slice_by_size(sizes: np.ndarray, budget: int) -> list[slice]:
    """Consecutive slices of items. None outgrows the budget by more than its last item."""
    block = (np.cumsum(sizes, dtype=np.int64) - sizes) // budget
    starts = np.flatnonzero(np.diff(block, prepend=-1)).tolist()
    return [slice(start, stop) for start, stop in pairwise([*starts, len(sizes)])]


def text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows, in blocks of about ``block_bytes`` of ``text``. No text is cut."""
    for batch in batches:
        for rows in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), block_bytes
        ):
            yield batch[rows]


def map_partitions(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """``mapInArrow`` for a function that yields its columns by name, as arrays or lists."""
    ship_package(rows.sparkSession)
    declared = StructType.fromDDL(schema)
    fields = to_arrow_schema(declared)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            yield from pa.table(columns, schema=fields).to_batches()
            _release_unused_memory()

    return rows.mapInArrow(run, declared)


def map_texts(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The rows that ``work`` makes of each block of texts."""
    return map_partitions(
        rows, lambda batches: map(work, text_blocks(batches, block_bytes)), schema
    )


def map_groups(
    rows: DataFrame, key: list[str], work: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """The rows that ``work`` makes of each group. The caller bounds the size of a group."""
    ship_package(rows.sparkSession)
    declared = StructType.fromDDL(schema)
    fields = to_arrow_schema(declared)

    def run(group: pa.Table) -> pa.Table:
        result = pa.table(work(group), schema=fields)
        if group.nbytes > _SMALL_GROUP_BYTES:
            _release_unused_memory()
        return result

    return rows.groupBy(*key).applyInArrow(run, declared)


def _release_unused_memory() -> None:
    """Workers outlive their tasks, and would each hold on to the most that any task needed."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
