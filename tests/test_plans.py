"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from firstspin.operators import joins
from firstspin.operators.assembly import build_nested_cards
from firstspin.operators.credits import stage_items
from firstspin.operators.joins import skew_join
from firstspin.operators.normalize import PollNormalizer
from firstspin.plans.announce import MailingConfig, announce
from firstspin.plans.ingest import compute_delta
from firstspin.queries import find_queries
from firstspin.runtime.staging import Staged
from firstspin.schemas import CATALOG
from firstspin.sources.catalog import copy_catalog
from firstspin.sources.outbox import Outbox
from firstspin.sources.tables import read_tables
from tests.builders import day, single
from tests.plans import final_plan, initial_plan

QUERIES = find_queries()


@pytest.fixture
def large(session_with):
    """Return a session with low size thresholds so small inputs are planned like large ones."""
    return session_with(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.shuffle.partitions": "32",
        }
    )


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(large):
    df = large.range(90_000).selectExpr(
        "if(id % 3 = 0, 0, id % 999) AS key", "rand(1) AS value"
    )
    totals_df = df.groupBy("key").agg(F.sum("value").alias("total"))

    def get_aggregation_plan(joined_df):
        return final_plan(joined_df.groupBy("key").agg(expr("max(value / total)")))

    assert "skew=true" in get_aggregation_plan(skew_join(df, totals_df, "key"))
    assert "skew=true" not in get_aggregation_plan(df.join(totals_df, "key"))


def test_single_cards_splits_skewed_artist_partition(large, make_folder):
    numbers = range(30_000)
    folder = make_folder(
        tracks=[single(f"t{n}", name=f"Song {n}") for n in numbers],
        track_artist=[(f"t{n}", f"a{n % 900 if n % 3 else 0}") for n in numbers],
        artists=[(f"a{n}", "Name", 1) for n in range(900)],
        artist_genre=[("a0", "pop")],
    )
    assert re.search(
        r"skew=true.*artist_id", final_plan(QUERIES["single_cards"](large, folder))
    )


@pytest.mark.parametrize(
    "name",
    [
        "album_cards",
        "render_single_cards",
        "enrich_credits",
        "artist_discography",
        "genre_pairs",
        "send_calendar",
        "scan_release_feed",
        "approx_genre_reach",
        "delivery_list",
    ],
)
def test_plan_has_no_python_udf_cartesian_product_or_broadcast(
    large, awkward_folder, name
):
    plan = initial_plan(QUERIES[name](large, awkward_folder))
    assert not re.search("Python|InArrow|InPandas|Cartesian|Broadcast", plan)


@pytest.mark.parametrize(
    "name", ["limit_feed", "genre_top_releases", "popularity_movers"]
)
def test_top_n_limit_is_applied_before_shuffle(large, awkward_folder, name):
    plan = initial_plan(QUERIES[name](large, awkward_folder))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_run_date_filter_is_pushed_down(spark, awkward_folder):
    plan = initial_plan(
        QUERIES["albums_collected_on"](spark, awkward_folder), "formatted"
    )
    assert "EqualTo(collection_date,2024-01-03)" in plan


def test_unused_nested_fields_are_pruned(spark, awkward_folder):
    links_df = PollNormalizer(read_tables(spark, awkward_folder)).offered("album_track")
    assert "items:array<struct<id:string,track_number:int>>" in initial_plan(
        links_df, "formatted"
    )
    feed_runs_plan = initial_plan(
        QUERIES["feed_runs"](spark, awkward_folder), "formatted"
    )
    assert "items:array<struct<id:string>>" in feed_runs_plan


def test_line_is_reparsed_only_if_first_parse_fails(spark, awkward_folder):
    plan = initial_plan(
        QUERIES["scan_release_tracks"](spark, awkward_folder), "formatted"
    )
    assert plan.count("parseJson") == 2 and re.search(r"coalesce\([^,]*parseJson", plan)
    assert "EqualTo(kind,track_page)" in plan


def test_large_ingest_scans_track_pages_once_and_does_not_shuffle_existing_keys(
    large, awkward_folder, tmp_path, staged_frames, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    tables = read_tables(large, awkward_folder)
    compute_delta(
        tables, copy_catalog(large, tables, str(tmp_path / "catalog")).tables()
    )

    plans = "".join(initial_plan(df, "formatted") for df in staged_frames)
    assert len(re.findall(r"ReadSchema: struct<release_id:string,items", plans)) == 1
    # Spark disables a bucketed scan if it is followed by a shuffle anyway.
    assert re.findall(r"Bucketed: (\w+)", plans) == ["true"] * len(CATALOG)


def test_announce_scans_each_table_at_most_twice(
    spark, awkward_folder, tmp_path, staged_frames
):
    tables = read_tables(spark, awkward_folder)
    announce(
        tables,
        tables["recipients"],
        Outbox(spark, str(tmp_path)),
        MailingConfig("a@b.c"),
        day(3),
    )
    plans = "".join(initial_plan(df, "formatted") for df in staged_frames)
    assert all(1 <= plans.count(f"/{name}.parquet") <= 2 for name in CATALOG)


@pytest.mark.parametrize("name, most", [("album_cards", 11), ("single_cards", 9)])
def test_card_shuffle_count_is_bounded_without_broadcasts(
    large, awkward_folder, name, most
):
    assert initial_plan(QUERIES[name](large, awkward_folder)).count("Exchange") <= most


def test_nested_cards_are_aggregated_in_one_shuffle(large, awkward_folder):
    tables = read_tables(large, awkward_folder)
    plan = initial_plan(build_nested_cards(tables, stage_items(tables)))
    assert plan.count("Exchange hashpartitioning(item_id") == 1
    assert not re.search(r"hashpartitioning\([^)]*(track_id|run_date)", plan)


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
def test_join_with_large_key_set_prefilters_before_shuffle(large, monkeypatch, how):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    df = large.range(1000)
    staged_keys = Staged(large.range(10))
    plan = initial_plan(joins.prefiltered_join(df, staged_keys, "id", how))
    assert re.search(
        r"Exchange hashpartitioning\(id.*\n.*BroadcastHashJoin.*LeftSemi", plan
    )
    assert plan.count("Exchange hashpartitioning(id") == 2

    monkeypatch.setattr(joins, "MAX_FILTERED_KEYS", 9)
    assert "Broadcast" not in initial_plan(
        joins.prefiltered_join(df, staged_keys, "id", how)
    )
