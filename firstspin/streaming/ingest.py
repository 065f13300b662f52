"""Streaming ingestion of release pages, with optional announcements.

Deduplication keys must be retained indefinitely, which rules out a watermark, so these streams use
the catalog as their state. ``lookups`` is the folder with ``track_pages`` and ``artist_profiles``.
Each batch loads its new files into keyed stores and queries those, so no landed file is read twice.
A page's lookups must land before the page. If that is not guaranteed, use ``streaming.completion``.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.streaming import StreamingQuery

from firstspin.operators.credits import build_pruned_card_index
from firstspin.operators.skimming import chain_tables
from firstspin.plans.announce import MailingConfig, compose_messages, write_outbox
from firstspin.plans.compaction import compact_catalog
from firstspin.plans.ingest import compute_delta, ingest_batch
from firstspin.runtime.staging import staging_scope
from firstspin.schemas import (
    DATE,
    INT,
    LONG,
    MESSAGES,
    RELEASE_PAGE,
    TEXT,
    build_struct,
)
from firstspin.sources.batch_tables import BatchTable
from firstspin.sources.catalog import Catalog
from firstspin.sources.lookups import LookupStores
from firstspin.sources.outbox import Outbox
from firstspin.sources.tables import scan_recipients
from firstspin.streaming.runner import (
    Schedule,
    read_landing_stream,
    start_foreach_batch,
)

ANNOUNCED_ITEMS = build_struct(
    run_date=DATE, kind=TEXT, item_id=TEXT, popularity=INT, artist_count=LONG
)


def start_catalog_stream(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    catalog: Catalog,
    schedule: Schedule,
) -> StreamingQuery:
    """Wrap ``start_foreach_batch`` with scheduled compaction of the catalog's small files."""

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        batch_handler(batch, batch_id)
        if schedule.compact_every and (batch_id + 1) % schedule.compact_every == 0:
            compact_catalog(catalog.spark, catalog.root)

    return start_foreach_batch(stream, run_batch, schedule)


def _collect_poll_dates(pages: DataFrame) -> list[date]:
    return [
        row.collection_date
        for row in pages.select("collection_date").distinct().collect()
    ]


class CatalogIngest:
    """Inserts each key once, however late its page arrives, keeping the first row ingested."""

    def __init__(self, catalog: Catalog, *, lookups: str):
        self.catalog = catalog
        self.lookups = lookups
        self._stores = LookupStores(catalog)

    def start(self, pages_path: str, schedule: Schedule) -> StreamingQuery:
        stream = read_landing_stream(
            self.catalog.spark, pages_path, RELEASE_PAGE, schedule.batch_bytes
        )
        return start_catalog_stream(stream, self.run_batch, self.catalog, schedule)

    def run_batch(self, pages: DataFrame, _batch_id: int) -> None:
        landing_tables = chain_tables(
            {"release_pages": pages}, self._stores.catch_up(self.lookups)
        )
        ingest_batch(landing_tables, self.catalog)


class DailyRuns:
    """Ingests and announces each poll as it arrives. Polls should land complete and in date order.

    A batch with several dates is processed in one pass, but each digest reflects the catalog as of
    its own date. That snapshot is only available before the append, so a batch first writes its
    digests to the ``journal``, then appends, then queues them. After a crash it recovers the
    digests from the journal, so a date's message is never skipped, duplicated or changed. A late
    page is still ingested, and its date's message is replaced as it would be by a rerun.
    """

    def __init__(
        self,
        catalog: Catalog,
        *,
        lookups: str,
        recipients: str,
        outbox: Outbox,
        journal: str,
        mailing: MailingConfig,
        limit: int | None = None,
    ):
        self.spark = catalog.spark
        self.lookups = lookups
        self._stores = LookupStores(catalog)
        self.catalog = catalog
        self.recipients = recipients
        self.outbox = outbox
        self.mailing = mailing
        self.limit = limit
        self._items = BatchTable(self.spark, f"{journal}/items", ANNOUNCED_ITEMS)
        self._messages = BatchTable(self.spark, f"{journal}/messages", MESSAGES)

    def start(self, pages_path: str, schedule: Schedule) -> StreamingQuery:
        stream = read_landing_stream(self.spark, pages_path, RELEASE_PAGE)
        return start_catalog_stream(stream, self.run_batch, self.catalog, schedule)

    def run_batch(self, pages: DataFrame, batch_id: int) -> None:
        recipients = scan_recipients(self.spark, self.recipients)
        run_dates = _collect_poll_dates(pages)
        stored_tables = self.catalog.tables()
        landing_tables = chain_tables(
            {"release_pages": pages}, self._stores.catch_up(self.lookups)
        )
        with staging_scope():
            delta = compute_delta(
                landing_tables, stored_tables, self.limit, self.catalog.layout
            )
            if batch_id not in self._messages:
                tables = delta.preview(stored_tables)
                self._items.append(build_pruned_card_index(tables, run_dates), batch_id)
                index = self._items.read([batch_id])
                self._messages.append(
                    compose_messages(tables, index, self.mailing), batch_id
                )
            delta.append_to(self.catalog)
        write_outbox(
            self._messages.read([batch_id]),
            recipients,
            self.outbox,
            self.mailing.sender,
        )

    def announced_items(self) -> DataFrame:
        """Return every album and single in a queued digest, with its artist count at that time."""
        queued_messages = self._messages.read().join(
            self.outbox.messages(), "run_date", "left_semi"
        )
        latest_batches = queued_messages.groupBy("run_date").agg(
            F.max("batch_id").alias("batch_id")
        )
        return (
            self._items.read()
            .join(broadcast(latest_batches), latest_batches.columns)
            .drop("batch_id")
        )
