"""Store a corpus as bit-packed token ids with random access to its documents.

A store is a folder with ``shards/*.tokens`` in the ``bit_packing`` format and a Parquet table
``index`` that records each document's location. Every task attempt writes a uniquely named shard,
and Spark commits the index rows of only one attempt. Orphaned shards from lost executors are
therefore never read.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from firstspin.llm.bit_packing import BLOCK_IDS, TokenReader, TokenWriter, required_bits
from firstspin.llm.corpus import select_texts
from firstspin.llm.encoding import Encoder
from firstspin.llm.tasks import Columns, slice_by_size, map_partitions, text_blocks
from firstspin.llm.words import lengths_to_offsets
from firstspin.runtime import files

_INDEX = "doc_id bigint, shard string, position bigint, n_tokens bigint"
_IDS_PER_READ = 1 << 20


def write_token_files(
    docs: DataFrame, folder: str, encoder: Encoder, block_ids: int = BLOCK_IDS
) -> None:
    """Write each document's token ids in ascending ``doc_id`` order, one shard per range partition.

    A null or empty text is encoded as just the end-of-document token. Every row is a document: null
    ids sort first, and duplicate ids are ordered by text. Empty input creates an empty store. Fails
    if the folder already contains a store. Texts are never truncated, and other columns are not
    read.
    """
    spark = docs.sparkSession
    write_func = partial(
        _write_shard,
        shards=files.qualify_path(spark, f"{folder}/shards"),
        encoder=spark.sparkContext.broadcast(encoder),
        block_ids=block_ids,
    )
    sorted_df = (
        select_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    map_partitions(sorted_df, write_func, _INDEX).write.parquet(f"{folder}/index")


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ``shard``, ``position``, ``n_tokens`` and global ``start`` offset."""
    index = spark.read.schema(_INDEX).parquet(f"{folder}/index")
    shard_sizes = index.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    shard_offset = F.sum("size").over(Window.orderBy("shard")) - col("size")
    return index.join(
        shard_sizes.select("shard", shard_offset.alias("before")), "shard"
    ).select(*index.columns, (col("before") + col("position")).alias("start"))


def read_token_files(
    spark: SparkSession, folder: str, where: str = "true"
) -> DataFrame:
    """Read ``doc_id``, ``start`` and ``ids`` for the documents whose index rows match ``where``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers.
    """
    # Index rows are far smaller than their documents, so Spark must not size tasks by input bytes.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    filtered_index = (
        token_index(spark, folder)
        .filter(where)
        .repartition(num_partitions, expr(f"start div {_IDS_PER_READ}"))
        .sortWithinPartitions("start")
    )
    read_func = partial(
        _read_documents, shards=files.qualify_path(spark, f"{folder}/shards")
    )
    return map_partitions(
        filtered_index, read_func, "doc_id bigint, start bigint, ids binary"
    )


def _open_folder(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    if uri.startswith("file:"):
        return LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _write_shard(
    batches: Iterator[pa.RecordBatch], shards: str, encoder: Broadcast, block_ids: int
) -> Iterator[Columns]:
    blocks = text_blocks(batches)
    if (first_block := next(blocks, None)) is None:
        return
    fs, path = _open_folder(shards)
    fs.create_dir(path)
    shard_name = f"{TaskContext.get().partitionId():010d}-{uuid4().hex}.tokens"
    with fs.open_output_stream(f"{path}/{shard_name}", compression=None) as file:
        writer = TokenWriter(file, required_bits(encoder.value.largest_id), block_ids)
        for block in chain([first_block], blocks):
            token_ids, offsets = encoder.value.encode(block["text"])
            yield {
                "doc_id": block["doc_id"],
                "shard": [shard_name] * len(block),
                "position": writer.count + offsets[:-1],
                "n_tokens": np.diff(offsets),
            }
            writer.append(token_ids)
        writer.finish()


def _read_documents(
    batches: Iterator[pa.RecordBatch], shards: str
) -> Iterator[Columns]:
    fs, path = _open_folder(shards)
    for run in chain.from_iterable(map(_split_contiguous_runs, batches)):
        offsets = lengths_to_offsets(run["n_tokens"].to_numpy()).tolist()
        with fs.open_input_file(f"{path}/{run['shard'][0].as_py()}") as file:
            token_ids = TokenReader(file).read(run["position"][0].as_py(), offsets[-1])
        documents = [
            token_ids[start:stop].tobytes() for start, stop in pairwise(offsets)
        ]
        yield {"doc_id": run["doc_id"], "start": run["start"], "ids": documents}


def _split_contiguous_runs(index: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split index rows into runs that are contiguous in one shard and small enough for one read."""
    positions = index["position"].to_numpy()
    sizes = index["n_tokens"].to_numpy()
    shard_offsets = index["start"].to_numpy() - positions
    is_boundary = (np.diff(positions) != sizes[:-1]) | (np.diff(shard_offsets) != 0)
    for start, stop in pairwise(
        [0, *(np.flatnonzero(is_boundary) + 1).tolist(), len(index)]
    ):
        for row_slice in slice_by_size(sizes[start:stop], _IDS_PER_READ):
            yield index[start:stop][row_slice]
