"""Helpers for running streaming queries over a landing folder."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from firstspin.schemas import ResponseSpec


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location (``progress``) and trigger settings for a streaming query.

    Without an ``interval``, the query processes the available files and stops, then resumes from
    its checkpoint on restart. Order-independent streams process a backlog in batches of about
    ``batch_bytes``. Streams that append to a catalog compact it every ``compact_every`` batches,
    if set.
    """

    progress: str
    interval: str | None = None
    batch_bytes: int = 64 << 30
    compact_every: int | None = None


def read_landing_stream(
    spark: SparkSession,
    path: str,
    response_spec: ResponseSpec,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream responses from Parquet. Without ``batch_bytes``, a batch reads all available files."""
    options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    return (
        spark.readStream.schema(response_spec.landed_schema)
        .options(**options)
        .parquet(path)
    )


def start_foreach_batch(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    schedule: Schedule,
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch to ``batch_handler``. A batch may be redelivered after a crash."""
    trigger = (
        {"processingTime": schedule.interval}
        if schedule.interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(batch_handler)
        .option("checkpointLocation", schedule.progress)
        .trigger(**trigger)
        .start()
    )
