"""Personalized digests of the day's top releases in the genres each subscriber follows."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, lit, struct

from firstspin.functions.ordering import collect_sorted
from firstspin.operators.credits import ITEM_KEY, get_pruned_credits
from firstspin.operators.digest import (
    digest_html,
    collect_digest_cards,
    render_item_cards,
)
from firstspin.operators.joins import skew_join
from firstspin.operators.ranking import top_per_group
from firstspin.plans.announce import MailingConfig
from firstspin.runtime.staging import Staged, stage, staging_scope
from firstspin.schemas import Tables
from firstspin.sources.outbox import Outbox

DEFAULT_PERSONAL_CARDS = 10


def queue_personalized_digests(
    tables: Tables,
    interests: DataFrame,
    outbox: Outbox,
    mailing: MailingConfig,
    run_date: date,
    limit: int = DEFAULT_PERSONAL_CARDS,
) -> None:
    """Queue a message for each ``address`` in ``interests`` whose ``genre`` has new releases.

    Each message shows the ``limit`` most popular cards in the followed genres and names no other
    subscriber. These cards are always among the top cards per genre, so only those are rendered,
    once for all subscribers. Rerunning a date overwrites all of its messages.
    """
    order = [desc_nulls_last("popularity"), "kind", "item_id"]
    with staging_scope():
        top_by_genre = stage(
            top_per_group(_cards_by_genre(tables, run_date), ["genre"], order, limit)
        )
        subscriptions = interests.select("address", "genre").dropna()
        candidates = (
            skew_join(subscriptions, top_by_genre.drop("rank"), "genre")
            .drop("genre")
            .distinct()
        )
        top_by_address = top_per_group(candidates, ["address"], order, limit)

        items = Staged(
            top_by_genre.select(*ITEM_KEY, lit(run_date).alias("run_date")).distinct()
        )
        html = stage(render_item_cards(tables, items).drop("run_date"))
        cards = collect_sorted(struct("rank", "kind", "item_id", "popularity")).alias(
            "cards"
        )
        messages = collect_digest_cards(
            skew_join(top_by_address, html, ITEM_KEY), "address", cards
        ).select(
            lit(run_date).alias("run_date"),
            lit(mailing.subject).alias("subject"),
            lit(mailing.sender).alias("from_address"),
            col("address").alias("to_address"),
            "cards",
            digest_html(mailing.subject),
        )
        outbox.personal.replace(messages, [run_date])


def _cards_by_genre(tables: Tables, run_date: date) -> DataFrame:
    credits = stage(
        get_pruned_credits(tables, run_date).select(
            *ITEM_KEY, "artist_id", "popularity"
        )
    )
    cards = credits.groupBy(*ITEM_KEY).agg(F.max("popularity").alias("popularity"))
    genres = skew_join(credits, tables["artist_genre"], "artist_id").select(
        *ITEM_KEY, "genre"
    )
    return skew_join(genres.distinct(), cards, ITEM_KEY)
