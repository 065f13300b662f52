from itertools import permutations
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from firstspin.llm import packing, queries
from firstspin.llm.packing import (
    assemble_sequences,
    best_fit,
    split_into_pieces,
    bin_count_lower_bound,
    pack_pieces,
)
from tests.builders import collect_sorted_rows
from tests.llm.samples import EDGE_CASE_ROWS, prose


def make_pieces(spark, lengths):
    columns = {
        "doc_id": range(len(lengths)),
        "piece": [0] * len(lengths),
        "length": lengths,
    }
    return spark.createDataFrame(pa.table(columns))


def count_sequences(packed, capacity) -> int:
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    pieces = (
        packed.select("sequence_id", "offset", "length")
        .toPandas()
        .sort_values("offset")
    )
    ends = pieces.groupby("sequence_id").length.cumsum()
    assert (ends == pieces.offset + pieces.length).all() and ends.max() <= capacity
    return pieces.sequence_id.nunique()


def test_packs_every_token_once_and_splits_only_long_documents(
    make_docs, encoder, token_ids
):
    boundary_rows = [
        (100 + num_words, " the" * num_words) for num_words in (62, 63, 64, 127, 128)
    ]
    rows = [
        *((seed, prose(seed, seed)) for seed in range(50)),
        *boundary_rows,
        *EDGE_CASE_ROWS,
    ]
    packed = pack_pieces(split_into_pieces(make_docs(rows), encoder, 64), 64)

    expected = []
    for doc_id, text in rows:
        ids = np.array(token_ids(text), "<u4")
        stops = range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)
        for piece, (start, stop) in enumerate(zip([0, *stops], stops)):
            expected.append(
                (doc_id, piece, start, stop - start, ids[start:stop].tobytes())
            )
    assert collect_sorted_rows(packed, *packed.columns[:5]) == sorted(
        expected, key=repr
    )

    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed), "sequence_id", "ids")
    )
    assert count_sequences(packed, 64) == len(sequences)
    for row in packed.collect():
        assert sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)


def test_best_fit_selects_fullest_bin_with_capacity():
    bins, offsets = best_fit([6, 7, 5, 3, 4, 2], 10)
    assert (bins.tolist(), offsets.tolist()) == ([0, 1, 2, 1, 0, 2], [0, 0, 0, 7, 6, 5])


def test_lower_bound_never_exceeds_optimum():
    rng = Random(1)
    for _ in range(150):
        capacity = rng.randint(1, 30)
        lengths = [rng.randint(1, capacity) for _ in range(6)]
        # Best fit is optimal for at least one permutation of the items.
        optimum = min(
            best_fit(order, capacity)[0].max() + 1 for order in permutations(lengths)
        )
        assert (
            sum(lengths) / capacity
            <= bin_count_lower_bound(np.array(lengths), capacity)
            <= optimum
        )


@pytest.mark.parametrize(
    "lengths, bins", [([51] * 9, 9), ([34] * 12, 6), ([70] * 4 + [31] * 4, 6)]
)
def test_lower_bound_is_tighter_than_total_length_bound(lengths, bins):
    assert (
        bin_count_lower_bound(np.array(lengths), 100) == bins > -(-sum(lengths) // 100)
    )


def test_repacking_across_partitions_reduces_sequence_count(spark, monkeypatch):
    pieces = make_pieces(spark, np.random.default_rng(1).integers(15, 50, 1500))
    repacked = pack_pieces(pieces, 100, partition_size=30)
    assert collect_sorted_rows(repacked, "doc_id", "length") == collect_sorted_rows(
        pieces, "doc_id", "length"
    )
    assert collect_sorted_rows(
        pack_pieces(pieces.repartition(5), 100, 30)
    ) == collect_sorted_rows(repacked)

    monkeypatch.setattr(packing, "_CAN_IMPROVE", "false")
    assert count_sequences(repacked, 100) < count_sequences(
        pack_pieces(pieces, 100, 30), 100
    )


def reference_best_fit(lengths, capacity) -> list[int]:
    """Return sorted bin loads from best-fit decreasing, scanning every bin for each item."""
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


def test_bin_loads_match_reference_best_fit():
    for seed in range(30):
        lengths = sorted(Random(seed).choices(range(1, 70), k=200), reverse=True)
        loads = np.bincount(best_fit(lengths, 100)[0], lengths)
        assert sorted(loads) == reference_best_fit(lengths, 100)


def test_sample_corpus_packs_efficiently_with_valid_checksums(
    spark, data_dir, token_ids
):
    folder = f"{data_dir}/sf0.01"
    packed = queries.packed_sequences(spark, folder)
    texts = collect_sorted_rows(queries.read_documents(spark, folder), "doc_id", "text")
    ids = {doc_id: np.array(token_ids(text), "<u4") for doc_id, text in texts}

    pieces = packed.collect()
    lengths = [row.length for row in pieces]
    assert sum(lengths) == sum(map(len, ids.values()))
    assert all(
        row.ids_crc32 == crc32(ids[row.doc_id][row.start :][: row.length])
        for row in pieces
    )
    assert count_sequences(packed, 2048) <= len(reference_best_fit(lengths, 2048))


def test_perfect_packing_has_zero_optimality_gap(spark):
    packed = pack_pieces(make_pieces(spark, [60, 40, 100, 30, 70]), 100)
    assert count_sequences(packed, 100) == 3
    assert collect_sorted_rows(packed, "partition_gap") == [(0,)] * 5


def test_oversized_piece_raises(spark):
    with pytest.raises(Exception, match="1 to 100 tokens"):
        pack_pieces(make_pieces(spark, [101]), 100)
