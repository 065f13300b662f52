"""Generate co-occurrence pairs for reports that output the pairs themselves."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    struct,
)

from firstspin.operators.joins import skew_join

TILE_SIZE = 64


def co_occurrences(
    df: DataFrame,
    group_cols: Sequence[str],
    member_col: str,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return the group columns and structs ``a`` and ``b`` for each pair of rows in a group.

    Within a pair, ``a`` has the lower ``member_col``. Each group is hashed into tiles of about
    ``tile_size`` rows, and each pair of tiles has its own shuffle key. No task therefore holds more
    than two tiles of a group at a time, and large groups are distributed across the cluster.
    """
    payload_cols = [name for name in df.columns if name not in group_cols]
    large_groups = (
        df.groupBy(*group_cols)
        .agg(ceil(count("*") / tile_size).alias("_tiles"))
        .filter("_tiles > 1")
    )
    tile_pairs = (
        skew_join(df, large_groups, group_cols, "left")
        .withColumn(
            "_tile", expr(f"pmod(xxhash64(`{member_col}`), coalesce(_tiles, 1))")
        )
        .withColumn("_other", expr("explode(sequence(0, coalesce(_tiles, 1) - 1))"))
        .groupBy(
            *group_cols,
            least("_tile", "_other").alias("_low"),
            greatest("_tile", "_other").alias("_high"),
        )
        .agg(
            collect_list(struct("_tile", struct(*payload_cols).alias("row"))).alias(
                "_rows"
            )
        )
        .filter("size(_rows) > 1")
    )
    return (
        tile_pairs.withColumn("_a", explode("_rows"))
        .withColumn("_b", explode("_rows"))
        .filter(
            f"_a.row.`{member_col}` < _b.row.`{member_col}` AND (_low = _high OR _a._tile != _b._tile)"
        )
        .select(*group_cols, col("_a.row").alias("a"), col("_b.row").alias("b"))
    )
