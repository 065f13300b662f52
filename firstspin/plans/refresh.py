"""Refresh artist popularity, which the insert-only catalog never updates after the first load."""

from pyspark.sql import DataFrame

from firstspin.analytics.popularity import get_latest_popularity
from firstspin.runtime.staging import stage
from firstspin.schemas import CATALOG


def refresh_artists(
    artists: DataFrame, lookups: DataFrame, output_path: str
) -> DataFrame:
    """Write the artists with their latest popularity to a new table and return the changes.

    The source table is not modified. Refreshing the output with the same lookups changes nothing.
    """
    changes = stage(get_latest_popularity(artists, lookups))
    changes.to(CATALOG["artists"].schema).write.parquet(output_path)
    return changes
