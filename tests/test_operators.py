"""Test the generic DataFrame operators against plain Python reference implementations."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firstspin.operators import joins
from firstspin.operators.keys import (
    first_per_key,
    mark_stored,
    drop_all_duplicated_rows,
)
from firstspin.operators.pairs import co_occurrences
from firstspin.operators.ranking import number_rows, top_per_group
from firstspin.queries import quality
from firstspin.runtime.staging import Staged
from tests.builders import album, album_track_row, collect_sorted_rows
from tests.comparison import assert_same_table, run_sql
from tests.plans import initial_plan

SCHEMA = "key STRING, number INT, text STRING"
TEXTS = st.sampled_from([None, "", "a", "B", "～", "\U0001f3b5"])
ROWS = st.lists(st.tuples(TEXTS, st.none() | st.integers(-1, 2), TEXTS), max_size=40)
few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)


@pytest.fixture
def lopsided(session_with):
    """Return 3,000 skewed rows, two thirds on one hot key, with AQE partition coalescing off."""
    spark = session_with({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    key_sql = "CASE WHEN id % 3 > 0 THEN 'hot' WHEN id % 2 = 0 THEN string(id % 50) END AS key"
    return spark.range(3000).selectExpr(key_sql, "id * 7919 % 3001 AS value")


def reference_row_numbers(rows) -> list[tuple]:
    counts = Counter()
    result = []
    for key, value in sorted(rows, key=lambda row: row[1]):
        counts[key] += 1
        result.append((key, value, counts[key]))
    return sorted(result, key=repr)


@few_examples
@given(ROWS)
def test_first_per_key_selects_whole_row_with_nulls_last(spark, rows):
    def sort_key(row):
        return row[2] is None, row[2] or "", row[1] is None, row[1] or 0

    expected = {row[0]: row for row in sorted(rows, key=sort_key, reverse=True)}
    deduplicated_df = first_per_key(
        spark.createDataFrame(rows, SCHEMA), ["key"], ["text"]
    )
    assert collect_sorted_rows(deduplicated_df) == sorted(expected.values(), key=repr)


@few_examples
@given(ROWS)
def test_drop_all_duplicated_rows_removes_every_occurrence(spark, rows):
    expected = [row for row, count in Counter(rows).items() if count == 1]
    unique_df = drop_all_duplicated_rows(spark.createDataFrame(rows, SCHEMA))
    assert collect_sorted_rows(unique_df) == sorted(expected, key=repr)


def test_mark_stored_does_not_fan_out_on_duplicate_stored_keys(spark):
    stored_df = spark.range(6).selectExpr("id % 2 AS id")
    marked_df = mark_stored(spark.range(3), stored_df, ["id"])
    assert collect_sorted_rows(marked_df) == [(0, True), (1, True), (2, False)]


def test_row_numbers_are_consecutive_across_partitions(lopsided):
    numbered_df = number_rows(lopsided, ["key"], ["value"], "n")
    assert len(numbered_df.inputFiles()) == 8
    assert collect_sorted_rows(numbered_df) == reference_row_numbers(lopsided.collect())


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_per_group_with_small_and_large_limits(lopsided, limit):
    expected = [
        row for row in reference_row_numbers(lopsided.collect()) if row[2] <= limit
    ]
    assert (
        collect_sorted_rows(top_per_group(lopsided, ["key"], ["value"], limit))
        == expected
    )


def test_co_occurrences_emits_each_pair_once_across_tiles(spark):
    df = spark.range(60).selectExpr("if(id < 45, 0, id % 7) AS key", "id AS member")
    expected = [
        (a.key, a.member, b.member)
        for a, b in combinations(df.collect(), 2)
        if a.key == b.key
    ]
    pairs_df = co_occurrences(df, ["key"], "member", tile_size=4)
    assert collect_sorted_rows(pairs_df, "key", "a.member", "b.member") == sorted(
        expected, key=repr
    )


def test_tiled_join_matches_standard_join(spark):
    left_df = spark.range(40).selectExpr("least(id, 5) AS key", "id AS x")
    right_df = spark.range(2, 50).selectExpr("least(id, 5) AS key", "id % 20 AS y")
    joined_df = joins.tiled_join(left_df, right_df, ["key"], tile_size=4)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key")
    )


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
def test_prefiltered_join_is_exact_with_saturated_filter(
    spark, monkeypatch, how, nulls_match
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(joins, "MAX_FILTER_BLOCKS", 1)
    df = spark.range(900).selectExpr("id AS block", "nullif(int(id % 600), 0) AS key")
    lookup = Staged(
        spark.range(0, 600, 5).selectExpr("nullif(id, 0) AS key", "id AS payload")
    )
    reference_join = joins.skew_join if nulls_match else type(df).join

    joined_df = joins.prefiltered_join(df, lookup, "key", how, nulls_match)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        reference_join(df, lookup.frame, "key", how)
    )


def test_key_filter_broadcasts_only_within_distinct_key_limit(spark, monkeypatch):
    table_df = spark.range(100)
    lookup_keys = Staged(spark.range(30).selectExpr("id % 3 AS id"))
    monkeypatch.setattr(joins, "MAX_LISTED_KEYS", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 3)
    assert collect_sorted_rows(
        joins.KeyScanFilter(lookup_keys, "id").narrow(table_df, "id")
    ) == [(0,), (1,), (2,)]
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 2)
    assert joins.KeyScanFilter(lookup_keys, "id").narrow(table_df, "id") is table_df


def test_small_key_set_with_special_characters_is_pushed_down(make_tables):
    keys = ["", "plain", "it's", "back\\slash", "${env:HOME}", "line\nbreak", "🎵"]
    artists_df = make_tables(artists=[(key, "Name", 1) for key in (*keys, "other")])[
        "artists"
    ]
    key_filter = joins.KeyScanFilter(
        Staged(artists_df.filter("artist_id != 'other'")), "artist_id"
    )
    filtered_df = key_filter.narrow(artists_df, "artist_id")
    assert {row.artist_id for row in filtered_df.collect()} == set(keys)
    assert "PushedFilters: [In(artist_id" in initial_plan(filtered_df, "formatted")


def test_similarity_join_finds_all_album_pairs_with_frequent_track_titles(
    spark, make_folder
):
    rng = Random(5)
    titles = [f"title {n}" for n in range(14)]
    albums = {f"lp{n}": rng.sample(titles, rng.randint(1, 13)) for n in range(150)}
    albums |= {f"copy{n}": titles[:3] for n in range(70)}
    folder = make_folder(
        albums=[album(album_id) for album_id in albums],
        tracks=[album_track_row(title, f" {title.upper()}") for title in titles],
        album_track=[
            (album_id, title, 1)
            for album_id, track_titles in albums.items()
            for title in track_titles
        ],
    )
    expected = run_sql(quality.NEAR_DUPLICATE_ALBUMS_SQL, folder)
    assert 0.7 in expected["jaccard"].to_pylist()
    assert_same_table(quality.near_duplicate_albums(spark, folder).toArrow(), expected)
