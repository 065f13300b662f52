from io import BytesIO
from itertools import accumulate, pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from firstspin.llm import queries, token_files
from firstspin.llm.bit_packing import (
    TokenReader,
    TokenWriter,
    required_bits,
    pack_ids,
    unpack_ids,
)
from firstspin.llm.encoding import Encoder, tokenizer_file
from firstspin.llm.token_files import read_token_files, write_token_files
from tests.builders import collect_sorted_rows
from tests.llm.samples import EDGE_CASE_ROWS, prose

EDGE_CASE_FRAGMENTS = [
    *"as1.'é漢🙂 \n\t\x1c\x85\xa0\u1680\u180e\u2003\u2028\u205f\u3000",
    "'ll",
    "<|endoftext|>",
]


def encode(encoder, texts) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, token_ids, texts):
    assert encode(encoder, texts) == [token_ids(text) for text in texts]


def test_other_tokenizer_types_use_full_text_encoding():
    path = tokenizer_file("word_bpe_49k.json")
    texts = ["Two  WORDS\nand more", ""]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert encode(Encoder(path, end_id=7), texts) == [
        [*encoding.ids, 7] for encoding in expected
    ]


@pytest.mark.parametrize("bits", range(1, 33))
def test_packed_ids_use_exact_bit_width(bits):
    ids = np.append(
        np.random.default_rng(bits).integers(0, 1 << bits, 36), (1 << bits) - 1
    )
    expected_int = sum(int(value) << bits * index for index, value in enumerate(ids))
    packed = pack_ids(ids, bits)
    assert required_bits(int(ids.max())) == bits
    assert packed == expected_int.to_bytes((37 * bits + 7) // 8, "little")
    assert unpack_ids(packed, bits, 37).tolist() == ids.tolist()


def test_reader_supports_arbitrary_ranges():
    ids = np.arange(50, dtype=np.uint32) * 37
    file = BytesIO()
    writer = TokenWriter(file, bits=11, block_ids=7)
    for chunk in np.split(ids, [3, 3, 30]):
        writer.append(chunk)
    writer.finish()

    reader = TokenReader(file)
    for start in range(51):
        for stop in range(start, 51):
            assert reader.read(start, stop - start).tolist() == ids[start:stop].tolist()
    with pytest.raises(IndexError):
        reader.read(49, 2)
    with pytest.raises(ValueError, match="complete"):
        TokenReader(BytesIO(file.getvalue()[:-1]))
    with pytest.raises(ValueError, match="does not fit"):
        pack_ids(ids, 10)


def test_round_trip_orders_documents_by_id(spark, make_corpus, token_ids):
    rows = [*((seed * 7 % 40, prose(seed)) for seed in range(40)), *EDGE_CASE_ROWS]
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    )
    ids = [np.array(token_ids(text), "<u4") for _, text in sorted_rows]
    offsets = accumulate(map(len, ids), initial=0)
    expected = [
        (row[0], offset, len(tokens), crc32(tokens))
        for row, offset, tokens in zip(sorted_rows, offsets, ids)
    ]
    result_df = queries.token_file_round_trip(spark, make_corpus(rows))
    assert collect_sorted_rows(result_df) == sorted(expected, key=repr)


def test_store_ignores_failed_attempts_and_is_never_overwritten(
    spark, make_docs, encoder, token_ids, tmp_path, monkeypatch
):
    def fail_on_first_attempt(batches, **options):
        yield from token_files._write_shard(batches, **options)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up failure")

    # Workers re-import the module, so _write_shard still resolves to the unpatched function there.
    monkeypatch.setattr(token_files, "_write_shard", fail_on_first_attempt)
    docs = make_docs([(seed, prose(seed)) for seed in range(20)])
    store = tmp_path / "my store"
    write_token_files(docs, str(store), encoder, block_ids=50)

    indexed_shard_count = (
        token_files.token_index(spark, str(store)).select("shard").distinct().count()
    )
    assert len(list(store.glob("shards/*"))) == 2 * indexed_shard_count
    filtered_rows = read_token_files(
        spark, str(store), "doc_id IN (3, 4, 17)"
    ).collect()
    assert {
        row.doc_id: np.frombuffer(row.ids, "<u4").tolist() for row in filtered_rows
    } == {seed: token_ids(prose(seed)) for seed in (3, 4, 17)}
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(docs, str(store), encoder)


def test_full_word_cache_does_not_change_ids(token_ids, monkeypatch):
    monkeypatch.setattr("firstspin.llm.encoding._MEMORY_BYTES", 2000)
    small_cache_encoder = Encoder(tokenizer_file(queries.BYTE_BPE_FILE))
    for seed in range(20):
        assert encode(small_cache_encoder, [prose(seed)]) == [token_ids(prose(seed))]
