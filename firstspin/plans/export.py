"""Publish cards as a nested table, for consumers other than the digest."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, transform

from firstspin.operators.assembly import build_nested_cards
from firstspin.operators.credits import RunDates, stage_items
from firstspin.runtime.staging import staging_scope
from firstspin.schemas import NESTED_CARDS
from firstspin.sources.batch_tables import DatedTable
from firstspin.sources.tables import read_tables


def export_cards(
    spark: SparkSession, run_dates: RunDates = None, *, catalog: str, output: str
) -> DatedTable:
    """Write one row per card for one, several or all dates, and return the table.

    Each card has ordered ``artists``, ``genres`` and ``tracks``, and each track has ``guests``.
    These arrays are never null. Re-exporting a date overwrites only that date's partition.
    """
    tables = read_tables(spark, catalog)
    output_table = DatedTable(spark, output, NESTED_CARDS)
    requested_dates = [run_dates] if isinstance(run_dates, date) else run_dates or ()
    with staging_scope():
        cards = _deduplicate_cards(
            build_nested_cards(tables, stage_items(tables, run_dates))
        )
        # Rebalance to coalesce a small date partition into one file and split a large one across tasks.
        output_table.replace(cards.hint("rebalance", "run_date"), requested_dates)
    return output_table


def _deduplicate_cards(cards: DataFrame) -> DataFrame:
    """Deduplicate each card's artists and track guests, since Parquet does not enforce unique keys."""

    def with_distinct_guests(track: Column) -> Column:
        return track.withField("guests", array_distinct(track["guests"]))

    tracks = transform("tracks", with_distinct_guests)
    return cards.withColumns({"artists": array_distinct("artists"), "tracks": tracks})
