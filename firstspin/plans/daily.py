"""The daily job: ingest one day's poll, then announce the releases first collected that day."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from firstspin.operators.skimming import chain_tables
from firstspin.plans.announce import MailingConfig, announce_cards, stage_card_index
from firstspin.plans.ingest import IngestReport, ingest_batch
from firstspin.plans.raw_lines import ingest_new_json_files
from firstspin.sources.catalog import Catalog, init_catalog
from firstspin.sources.lookups import LookupStores
from firstspin.sources.outbox import Outbox
from firstspin.sources.tables import read_table, scan_recipients


@dataclass(frozen=True)
class DailyReport:
    """Result of a daily run: the ingest report, whether a message was queued, and the card index.

    ``cards`` is staged in the caller's scope.
    """

    ingest: IngestReport
    announced: bool
    cards: DataFrame


def run_daily(
    spark: SparkSession,
    run_date: date,
    *,
    landing: str,
    catalog: str,
    recipients: str,
    outbox: str,
    mailing: MailingConfig,
    limit: int | None = None,
) -> DailyReport:
    """Run the job for one date using the given paths. The catalog is created on first use.

    Track lists and profiles that landed since the last run are added to the catalog's lookup
    stores, which are then queried for the day's releases. This keeps the cost of a run from
    growing with the history.

    A missing recipient store fails the run before any write, and a failed ingest leaves the outbox
    untouched. Rerunning a date adds no rows and overwrites its message.
    """
    subscribers = scan_recipients(spark, recipients)
    catalog_store = init_catalog(spark, catalog)
    pages = read_table(spark, landing, "release_pages").filter(
        col("collection_date") == run_date
    )
    poll_tables = chain_tables(
        {"release_pages": pages}, LookupStores(catalog_store).catch_up(landing)
    )
    report = ingest_batch(poll_tables, catalog_store, limit)
    return _announce_day(
        report, catalog_store, run_date, subscribers, Outbox(spark, outbox), mailing
    )


def run_daily_from_json(
    spark: SparkSession,
    run_date: date,
    *,
    files: str,
    state: str,
    quarantine: str,
    catalog: str,
    recipients: str,
    outbox: str,
    mailing: MailingConfig,
) -> DailyReport:
    """Run the daily job on raw responses: ingest new JSON Lines files, then queue the digest.

    New rows use ``run_date`` as their collection date regardless of their poll, so a late response
    is announced by the first run that sees it. ``state`` is this job's dedicated state directory.
    """
    subscribers = scan_recipients(spark, recipients)
    catalog_store = init_catalog(spark, catalog)
    report = ingest_new_json_files(
        files, catalog_store, quarantine, state, collected_on=run_date
    )
    return _announce_day(
        report, catalog_store, run_date, subscribers, Outbox(spark, outbox), mailing
    )


def _announce_day(
    report: IngestReport,
    catalog: Catalog,
    run_date: date,
    subscribers: DataFrame,
    outbox: Outbox,
    mailing: MailingConfig,
) -> DailyReport:
    tables = catalog.tables()
    card_index = stage_card_index(tables, run_date)
    announced_dates = announce_cards(tables, card_index, subscribers, outbox, mailing)
    return DailyReport(report, bool(announced_dates), card_index)
