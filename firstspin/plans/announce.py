"""Build digests from the catalog and queue them in the outbox."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from firstspin.operators.credits import RunDates, build_pruned_card_index
from firstspin.operators.digest import (
    DEFAULT_MAX_CARDS,
    DEFAULT_TITLE,
    add_message_headers,
    build_digest,
    delivery_list,
)
from firstspin.runtime.staging import stage, staging_scope
from firstspin.schemas import Tables
from firstspin.sources.outbox import Outbox

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class MailingConfig:
    """Digest settings: sender, subject (also used as the heading) and maximum cards per section."""

    sender: str
    subject: str = DEFAULT_TITLE
    max_cards: int = DEFAULT_MAX_CARDS

    def __post_init__(self):
        if self.max_cards < 1:
            raise ValueError("A digest must show at least one card per section")


def compose_messages(
    tables: Tables, card_index: DataFrame, mailing: MailingConfig
) -> DataFrame:
    """Build one digest with message headers for each date in the card index."""
    digests = build_digest(tables, card_index, mailing.subject, mailing.max_cards)
    return add_message_headers(digests, mailing.sender, mailing.subject)


def write_outbox(
    messages: DataFrame, recipients: DataFrame, outbox: Outbox, sender: str
) -> list[date]:
    """Queue composed messages for the sender and all recipients, and return their run dates."""
    run_dates = sorted(row.run_date for row in messages.select("run_date").collect())
    if run_dates:
        outbox.write(messages, delivery_list(run_dates, recipients, sender))
    logger.info("Queued digests for: %s", ", ".join(map(str, run_dates)) or "no date")
    return run_dates


def announce(
    tables: Tables,
    recipients: DataFrame,
    outbox: Outbox,
    mailing: MailingConfig,
    run_dates: RunDates = None,
) -> list[date]:
    """Queue digests for one, several or all dates, and return the dates that had cards.

    Nothing is written for a date without cards. Rerunning a date overwrites its message.
    """
    with staging_scope():
        return announce_cards(
            tables, stage_card_index(tables, run_dates), recipients, outbox, mailing
        )


def stage_card_index(tables: Tables, run_dates: RunDates = None) -> DataFrame:
    """Stage ``run_date``, ``kind``, ``item_id`` and ``popularity`` for each card on the given dates."""
    return stage(
        build_pruned_card_index(tables, run_dates).drop("top_artist_id", "artist_count")
    )


def announce_cards(
    tables: Tables,
    card_index: DataFrame,
    recipients: DataFrame,
    outbox: Outbox,
    mailing: MailingConfig,
) -> list[date]:
    """Queue digests like ``announce``, using an index already built by ``stage_card_index``."""
    with staging_scope():
        messages = stage(compose_messages(tables, card_index, mailing))
        return write_outbox(messages, recipients, outbox, mailing.sender)
