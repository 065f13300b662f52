import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from firstspin.llm.encoding import Encoder, tokenizer_file
from firstspin.llm.queries import BYTE_BPE_FILE
from tests.llm.samples import CLASHING_COLUMNS


def _build_documents_table(rows) -> pa.Table:
    """Build a table from (id, text[, lang]) rows, with null metadata and colliding column names."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "lang": pa.array([(*row, None)[2] for row in rows], pa.string()),
        "source": pa.nulls(len(rows), pa.string()),
        "n_chars": pa.nulls(len(rows), pa.int64()),
    }
    clashing_columns = dict.fromkeys(
        CLASHING_COLUMNS, pa.array(["other"] * len(rows), pa.string())
    )
    return pa.table(columns | clashing_columns)


@pytest.fixture(scope="session")
def make_corpus(tmp_path_factory):
    """Return a factory that writes documents, labels and benchmark items to a new folder.

    Labels are (id, quality, toxic) tuples and benchmark items are (id, text) tuples.
    """

    def write_corpus(rows, labels=(), benchmark=()):
        folder = tmp_path_factory.mktemp("corpus")
        auxiliary_tables = {
            "labels": (
                labels,
                {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
            ),
            "benchmark": (benchmark, {"item_id": "int64", "text": "string"}),
        }
        pq.write_table(_build_documents_table(list(rows)), folder / "documents.parquet")
        for name, (table_rows, fields) in auxiliary_tables.items():
            records = [dict(zip(fields, row)) for row in table_rows]
            table = pa.Table.from_pylist(records, pa.schema(fields))
            pq.write_table(table, folder / f"{name}.parquet")
        return str(folder)

    return write_corpus


@pytest.fixture(scope="session")
def make_docs(spark, make_corpus):
    return lambda rows: spark.read.parquet(
        f"{make_corpus(rows)}/documents.parquet"
    ).repartition(3)


@pytest.fixture(scope="session")
def encoder():
    return Encoder(tokenizer_file(BYTE_BPE_FILE))


@pytest.fixture(scope="session")
def token_ids():
    """Return a function that encodes text directly with the tokenizer and appends the EOS id."""
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_BPE_FILE))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
