"""Validate approximate aggregations against exact counts."""

import pytest
from pyspark.sql.functions import count_if

from firstspin.analytics.estimates import find_frequent_artists
from firstspin.operators.key_filter import (
    mark_maybe_stored,
    load_key_filter,
    save_key_filter,
)
from firstspin.queries import analytics
from firstspin.queries.shared_sql import LANDING_CTES
from tests.comparison import assert_same_table, run_sql

EXACT_REACH_SQL = """
SELECT genre, count(DISTINCT artist_id) AS artists, count(DISTINCT track_id) AS tracks,
       count(DISTINCT album_id) AS albums
FROM artist_genre LEFT JOIN track_artist USING (artist_id) LEFT JOIN album_track USING (track_id)
GROUP BY genre
"""
EXACT_FREQUENT_LOOKUPS_SQL = """
SELECT artist_id, count(*) AS approx_lookups, sum(count(*)) OVER ()::BIGINT AS total_lookups
FROM artist_profiles GROUP BY artist_id QUALIFY approx_lookups * 1000 >= total_lookups
"""
EXACT_TRACK_CHECK_SQL = f"""
WITH {LANDING_CTES}
SELECT track_id, count(*) AS listings, track_id IN (SELECT track_id FROM tracks) AS stored
FROM listings WHERE track_id IS NOT NULL GROUP BY track_id
"""


@pytest.fixture(params=["supplied", "awkward"])
def folder(request, data_dir, awkward_folder):
    return awkward_folder if request.param == "awkward" else f"{data_dir}/sf0.1"


def test_approx_genre_reach_is_within_tolerance(spark, folder):
    estimates = {
        row.genre: row for row in analytics.approx_genre_reach(spark, folder).collect()
    }
    for exact in run_sql(EXACT_REACH_SQL, folder).to_pylist():
        estimate = estimates.pop(exact["genre"])
        assert estimate.artist_count == exact["artists"]
        assert estimate.approx_tracks == pytest.approx(exact["tracks"], rel=0.03)
        assert estimate.approx_albums == pytest.approx(exact["albums"], rel=0.03)
    assert not estimates


def test_stored_track_check_has_no_false_negatives(spark, folder):
    approx = analytics.approx_stored_track_check(spark, folder).toPandas()
    exact = run_sql(EXACT_TRACK_CHECK_SQL, folder).to_pandas()
    joined = approx.merge(exact, on=["track_id", "listings"])
    assert len(joined) == len(exact) == len(approx)
    assert joined[joined.stored].maybe_stored.all()
    assert joined[~joined.stored].maybe_stored.mean() <= 0.002


def test_key_filter_size_and_false_positive_rate_are_bounded(spark, tmp_path):
    num_stored, path = 100_000, tmp_path / "filter"
    keys_df = spark.range(2 * num_stored).selectExpr(
        "string(id) AS key", f"id < {num_stored} AS is_stored"
    )
    save_key_filter(keys_df.where("is_stored"), "key", str(path))

    marked_df = mark_maybe_stored(keys_df, "key", load_key_filter(spark, str(path)))
    positives = dict(
        marked_df.groupBy("is_stored").agg(count_if("maybe_stored")).collect()
    )
    assert positives[True] == num_stored and positives[False] <= num_stored / 1000
    assert (
        sum(file.stat().st_size for file in path.glob("*.parquet")) <= 3.2 * num_stored
    )


def test_frequent_lookups_are_exact_when_all_artists_fit_in_sketch(spark, folder):
    actual = analytics.approx_frequent_lookups(spark, folder).toArrow()
    assert_same_table(actual, run_sql(EXACT_FREQUENT_LOOKUPS_SQL, folder))


def test_frequent_lookups_error_is_bounded_when_artists_exceed_sketch_capacity(spark):
    total = 600_000
    id_sql = """CASE WHEN id % 3 = 0 THEN 'hub' WHEN id % 1500 IN (1, 2) THEN 'frequent'
                     WHEN id % 3000 IN (4, 5, 7) THEN 'borderline' WHEN id % 3000 = 8 THEN 'rare'
                     ELSE string(id) END AS artist_id"""
    actual = find_frequent_artists(
        spark.range(total, numPartitions=6).selectExpr(id_sql)
    ).collect()

    exact = {"hub": 200_000, "frequent": 800, "borderline": 600}
    assert {row.artist_id for row in actual} == exact.keys()
    for row in actual:
        assert row.total_lookups == total
        assert 0 <= row.approx_lookups - exact[row.artist_id] <= 0.00025 * total
