"""Replay archived responses through a streaming job to rebuild its output or test restarts."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from firstspin.runtime.staging import new_scratch_path
from firstspin.streaming.runner import Schedule


def replay(
    start_query: Callable[..., StreamingQuery],
    *archives: DataFrame,
    order_by: str = "landed_at",
    waves: int = 2,
) -> None:
    """Replay the archives unchanged in ``waves`` chunks of similar size, ascending by ``order_by``.

    ``start_query`` takes one landing folder per archive and a schedule. After each chunk is
    written, the job restarts from its checkpoint and runs until it has caught up. Rows with equal
    ``order_by`` values land in the same chunk.
    """
    spark = archives[0].sparkSession
    landing_paths = [new_scratch_path(spark, "landing") for _ in archives]
    schedule = Schedule(progress=new_scratch_path(spark, "progress"))
    sort_key = col(order_by)
    for lower, upper in pairwise(
        [None, *_compute_wave_boundaries(archives[0], order_by, waves), None]
    ):
        in_range = lit(True) if lower is None else sort_key > lower
        if upper is not None:
            in_range &= sort_key <= upper
        for archive, path in zip(archives, landing_paths):
            archive.filter(in_range).write.mode("append").parquet(path)
        start_query(*landing_paths, schedule).awaitTermination()


def _compute_wave_boundaries(df: DataFrame, column: str, waves: int) -> list[Column]:
    if waves < 2:
        return []
    quantiles = [wave / waves for wave in range(1, waves)]
    # Collect as strings, because Python datetimes would be interpreted in the local time zone.
    bounds = df.agg(percentile_approx(column, quantiles).cast("array<string>")).first()[
        0
    ]
    return [
        lit(bound).cast(df.schema[column].dataType)
        for bound in dict.fromkeys(bounds or ())
    ]
