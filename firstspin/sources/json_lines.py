"""Read and write raw responses as JSON Lines files, partitioned by ``kind``.

A document may begin with a ``landed_at`` field that records its arrival time in UTC. If the field
is absent, the file's modification time is used.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    lit,
    regexp_extract,
    regexp_replace,
    when,
)

from firstspin.functions.dates import instant_to_ntz
from firstspin.functions.text import joined

_KIND_FOLDER_PATTERN = r".*/kind=([^/]*)/"
_OBJECT_START_PATTERN = r"\A([ \t]*\{)"
_NEXT_FIELD_PATTERN = r'(?=[ \t]*")'
_LANDED_AT_PATTERN = (
    _OBJECT_START_PATTERN + r'"landed_at":"([0-9 T:.-]+)",' + _NEXT_FIELD_PATTERN
)

# This control character is invalid anywhere in JSON, both inside and outside strings.
_RECORD_SEPARATOR = "\x1e"
# By default, a file stream skips files with timestamps over a week older than the newest file.
_MAX_FILE_AGE = "36500d"


def land_lines(lines_df: DataFrame, path: str, join_lines: bool = False) -> None:
    """Append each ``body`` to its ``kind`` partition, embedding its ``landed_at`` timestamp.

    Multiline bodies are not valid JSON Lines. Each is written as a single malformed line, so no
    fragment of it can be parsed as a document. With ``join_lines``, line breaks are replaced with
    tabs instead, which JSON allows in exactly the same positions.
    """
    trimmed = btrim(coalesce("body", lit("")), lit(" \t\r\n"))
    body = when(col("body").rlike(r"[\r\n]"), trimmed).otherwise(joined(col("body")))
    line = regexp_replace(body, r"[\r\n]", "\t" if join_lines else _RECORD_SEPARATOR)
    replacement = joined('$1"landed_at":"', col("landed_at").cast("string"), '",')
    record = regexp_replace(
        line, lit(_OBJECT_START_PATTERN + _NEXT_FIELD_PATTERN), replacement
    )
    lines_df.select(record, "kind").write.partitionBy("kind").mode("append").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line under ``path`` as ``file``, ``kind``, ``body`` and ``landed_at`` columns."""
    return _extract_line_columns(spark.read.text(path, recursiveFileLookup=True))


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream the same columns as ``read_lines``, processing each file once."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return _extract_line_columns(reader.text(path, recursiveFileLookup=True))


def _extract_line_columns(raw_df: DataFrame) -> DataFrame:
    landed_at = regexp_extract("value", _LANDED_AT_PATTERN, 2).try_cast("timestamp_ntz")
    modified_at = instant_to_ntz(col("_metadata.file_modification_time"))
    return raw_df.select(
        col("_metadata.file_path").alias("file"),
        regexp_extract("_metadata.file_path", _KIND_FOLDER_PATTERN, 1).alias("kind"),
        regexp_replace("value", _LANDED_AT_PATTERN, "$1").alias("body"),
        coalesce(landed_at, modified_at).alias("landed_at"),
    )
