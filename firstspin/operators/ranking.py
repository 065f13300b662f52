"""Row numbers within groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from firstspin.operators.joins import skew_join
from firstspin.runtime.staging import stage

Order = Sequence[str | Column]

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def number_rows(
    df: DataFrame, group_cols: Sequence[str], order: Order, output_col: str
) -> DataFrame:
    """Add a 1-based row number per group as ``output_col``. ``order`` must break all ties.

    A window would sort each group in one task. Instead, rows are evenly range-partitioned, so a
    large group spans many tasks. A row's number is its position within its group and partition,
    plus the group's row count in earlier partitions. Staging keeps the partitioning stable between
    those two steps.
    """
    partitioned = stage(
        df.repartitionByRange(*group_cols, *order)
        .sortWithinPartitions(*group_cols, *order)
        .withColumns(
            {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    cumulative_count = F.sum("rows").over(
        Window.partitionBy(*group_cols).orderBy("_slice")
    )
    offsets = (
        partitioned.groupBy(*group_cols, "_slice")
        .agg(count("*").alias("rows"), F.max("_row").alias("last_row"))
        .select(
            *group_cols, "_slice", (cumulative_count - col("last_row")).alias("_shift")
        )
    )
    with_offsets = skew_join(partitioned, offsets, [*group_cols, "_slice"])
    return with_offsets.select(*df.columns, expr("_row + _shift").alias(output_col))


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Order,
    limit: int,
    output_col: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``output_col``.

    Below the window group limit threshold, Spark applies the limit in each task before the shuffle,
    which makes a window safe for groups of any size. Larger limits fall back to range partitioning.
    """
    if limit < int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        window = Window.partitionBy(*group_cols).orderBy(*order)
        ranked = df.withColumn(output_col, row_number().over(window))
    else:
        ranked = number_rows(df, group_cols, order, output_col)
    return ranked.filter(col(output_col) <= limit).withColumn(
        output_col, col(output_col).cast("bigint")
    )
