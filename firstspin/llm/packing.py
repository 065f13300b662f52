"""Pack tokenized documents into as few training sequences as possible, splitting only long ones.

Pieces are hashed into partitions of bounded size, and each partition is packed with best-fit
decreasing. A lower bound from dual feasible functions (Fekete and Schepers, 2001) identifies the
partitions that are provably optimal. The others shuffle their partially filled sequences and are
repacked until the sequence count stops decreasing.
"""

from bisect import bisect_left, insort
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from firstspin.llm.corpus import select_texts
from firstspin.llm.encoding import Encoder
from firstspin.llm.tasks import Columns, map_groups, map_texts
from firstspin.llm.words import lengths_to_offsets, get_parent_indices, concat_ranges
from firstspin.operators.keys import union_rows
from firstspin.runtime.staging import Staged, staged_result

SEQUENCE_LENGTH = 2048
PLACEMENT_COLUMNS = ("sequence_id", "offset", "partition_gap")

_PLACEMENT = (
    "row bigint, tie bigint, length bigint, sequence_id bigint, offset bigint, "
    "is_full boolean, partition_gap bigint"
)
_CAN_IMPROVE = "partition_gap > 0 AND NOT is_full"
# A sequence id encodes (exchange round, partition, bin index). The last two each use this many bits.
_ID_FIELD_BITS = 26
_ROUNDING_STEPS = range(1, 17)


def split_into_pieces(
    docs: DataFrame, encoder: Encoder, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` offset in the document,
    ``length`` and ``ids`` (token ids encoded as little-endian uint32 bytes).

    Only a document's first piece may be shorter than ``capacity``. A null or empty text produces
    one piece containing the end token. Every row is treated as a document, even if its id is null
    or duplicated. Only ``doc_id`` and ``text`` are read. Empty input returns no rows.
    """
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_texts(
        select_texts(docs),
        partial(_split_block, encoder=broadcast_encoder, capacity=capacity),
        schema,
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, partition_size: int = 50_000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, placing pieces contiguously from 0.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other
    length raises an error. Other columns are preserved unless they share a name with an added one.
    ``partition_gap`` bounds how many more sequences the piece's final partition uses than its
    optimum, so 0 means provably optimal. Repacking stops when a round saves no sequences. Ties in
    length are broken by a hash of ``doc_id`` and ``piece``, regardless of input partitioning. Empty
    input returns no rows.
    """
    input_pieces = pieces.drop(*PLACEMENT_COLUMNS)
    indexed = Staged(
        input_pieces.select(
            monotonically_increasing_id().alias("row"), struct("*").alias("given")
        )
    )
    unplaced = indexed.frame.select(
        "row", xxhash64("given.doc_id", "given.piece").alias("tie"), "given.length"
    )
    placements = _assign_sequences(
        unplaced, indexed.row_count, capacity, partition_size
    )
    return indexed.frame.join(placements, "row").select("given.*", *PLACEMENT_COLUMNS)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces by ``sequence_id`` into ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def best_fit(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Place each item, in order, in the fullest bin it fits, and return bin indices and offsets."""
    bins_by_free_space: dict[int, list[int]] = {}
    sorted_free_spaces: list[int] = []
    bins, offsets, new_bin_ids = [], [], count()
    for length in lengths:
        index = bisect_left(sorted_free_spaces, length)
        if index == len(sorted_free_spaces):
            free_space, bin_id = capacity, next(new_bin_ids)
        else:
            free_space = sorted_free_spaces[index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del bins_by_free_space[free_space], sorted_free_spaces[index]
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        if free_space - length not in bins_by_free_space:
            insort(sorted_free_spaces, free_space - length)
        bins_by_free_space.setdefault(free_space - length, []).append(bin_id)
    return np.array(bins, np.int64), np.array(offsets, np.int64)


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins in any packing.

    A dual feasible function transforms lengths so that items that fit in one bin still do, which
    makes the transformed total a valid bound. Two families are composed. The first drops items
    below a threshold and rounds items above ``capacity - threshold`` up to a full bin. The second
    rounds lengths down to discrete steps.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    best_bound = 0
    for threshold in [0, *sizes[2 * sizes <= capacity], (capacity + 1) // 2]:
        transformed = np.where(
            sizes > capacity - threshold, capacity, sizes * (sizes >= threshold)
        )
        best_bound = max(best_bound, -(-(transformed @ counts) // capacity))
        for steps in _ROUNDING_STEPS:
            quotient, remainder = np.divmod(transformed * (steps + 1), capacity)
            rounded = np.where(remainder == 0, transformed * steps, quotient * capacity)
            best_bound = max(best_bound, -(-(rounded @ counts) // (steps * capacity)))
    return int(best_bound)


@staged_result
def _assign_sequences(
    unplaced: DataFrame, piece_count: int, capacity: int, partition_size: int
) -> DataFrame:
    """Pack and repack using only lengths, so tokens are not shuffled until placement is final."""

    def pack(
        items: DataFrame, item_count: int, partition_key: str, exchange: int
    ) -> Staged:
        num_partitions = max(1, -(-item_count // partition_size))
        partitioned = items.withColumn(
            "partition", pmod(xxhash64(partition_key), lit(num_partitions))
        )
        pack_group = partial(_pack_partition, capacity=capacity, exchange=exchange)
        return Staged(
            map_groups(partitioned, ["partition"], pack_group, _PLACEMENT),
            sequences=count_if(col("offset") == 0),
            open_sequences=expr(f"count_if(offset = 0 AND {_CAN_IMPROVE})"),
            open_pieces=expr(f"count_if({_CAN_IMPROVE})"),
        )

    placements = pack(unplaced, piece_count, "tie", exchange=0)
    finalized = []
    for exchange in count(1):
        previous_metrics = placements.metrics
        if not previous_metrics["open_pieces"]:
            break
        finalized.append(placements.frame.filter(f"NOT ({_CAN_IMPROVE})"))
        pieces_to_repack = placements.frame.filter(_CAN_IMPROVE)
        placements = pack(
            pieces_to_repack, previous_metrics["open_pieces"], "sequence_id", exchange
        )
        if placements.metrics["sequences"] == previous_metrics["open_sequences"]:
            break
    return union_rows(*finalized, placements.frame).select("row", *PLACEMENT_COLUMNS)


def _split_block(block: pa.RecordBatch, encoder: Broadcast, capacity: int) -> Columns:
    token_ids, doc_offsets = encoder.value.encode(block["text"])
    piece_counts = -(-np.diff(doc_offsets) // capacity)
    doc_indices = get_parent_indices(lengths_to_offsets(piece_counts))
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    stops = (
        doc_offsets[doc_indices + 1]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    starts = np.maximum(stops - capacity, doc_offsets[doc_indices])
    return {
        "doc_id": block["doc_id"].take(doc_indices),
        "piece": piece_indices,
        "start": starts - doc_offsets[doc_indices],
        "length": stops - starts,
        "ids": [token_ids[start:stop].tobytes() for start, stop in zip(starts, stops)],
    }


def _pack_partition(items: pa.Table, capacity: int, exchange: int) -> Columns:
    items = items.sort_by(
        [("length", "descending"), ("tie", "ascending"), ("row", "ascending")]
    )
    lengths = items["length"].fill_null(0).to_numpy()
    if lengths[0] > capacity or lengths[-1] < 1:
        raise ValueError(f"Every piece must have 1 to {capacity} tokens")
    bins, offsets = best_fit(lengths.tolist(), capacity)
    if exchange:
        # Sequences are shuffled intact, so the previous packing can be reused if it is no worse.
        previous_sequence_ids, previous_bins = np.unique(
            items["sequence_id"].to_numpy(), return_inverse=True
        )
        if len(previous_sequence_ids) <= bins.max() + 1:
            bins = previous_bins
            offsets = items["offset"].to_numpy()
    id_prefix = exchange << _ID_FIELD_BITS | items["partition"][0].as_py()
    return {
        "row": items["row"],
        "tie": items["tie"],
        "length": lengths,
        "sequence_id": (id_prefix << _ID_FIELD_BITS) + bins,
        "offset": offsets,
        "is_full": np.bincount(bins, lengths)[bins] == capacity,
        "partition_gap": np.full(
            len(items), bins.max() + 1 - bin_count_lower_bound(lengths, capacity)
        ),
    }
