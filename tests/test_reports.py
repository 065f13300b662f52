"""Compare audits and reports with manually computed rows. The email addresses are synthetic."""

import pytest

from firstspin.queries import find_queries
from tests.builders import (
    album_track_row,
    at,
    day,
    listing,
    page,
    profile,
    release,
    collect_sorted_rows,
    single,
    track,
    write_tables,
)

FIRST_POLL = release("lp", name="Echo"), release("s", "single", name="", images=[])
TABLES = {
    "albums": [
        ("lp", day(3), "Echo", "2024-01-01", None),
        ("re", day(9), " ECHO ", "2023-12", None),
        ("void", day(3), "Void", "2023-02-29", None),
        ("lost", day(4), "Lost", None, None),
    ],
    "tracks": [
        single("t1", 1, "One", "p"),
        album_track_row("t2", "Two", ""),
        single("t3", 9, "Three"),
    ],
    "artists": [("a", "Ann", 10), ("b", "Bo", 90), ("c", None, None)],
    "artist_genre": [("a", "folk"), ("a", "pop"), ("b", "pop"), ("ghost", "jazz")],
    "album_artist": [("lp", "a"), ("re", "a"), ("lost", "ghost")],
    "album_track": [
        ("lp", "t1", 1),
        ("lp", "t2", 2),
        ("re", "t2", 3),
        ("re", "gone", 3),
        ("re", "t3", None),
    ],
    "track_artist": [("t1", "a"), ("t1", "b"), ("t2", "a"), ("t3", "b")],
    "recipients": [
        (" Fan@a.example ", "Zed"),
        ("fan@a.example", "Al"),
        ("fan@a.example", None),
        (None, None),
        ("x@y", "X"),
    ],
    "release_pages": [
        page(10, *FIRST_POLL),
        page(10, *FIRST_POLL, landed=at(12)),
        page(11, None, release("lp", name="Echo"), offset=5),
        page(14, release("s", "single"), release("mix", "compilation", artists=[])),
    ],
    "track_pages": [
        listing("s", track("t2", ["b"])),
        listing("unsighted", track("q") | {"artists": [{"id": "a", "name": "Ann"}]}),
    ],
    "artist_profiles": [
        profile(10, "a", 20),
        profile(10, "a", 99, landed=at(10, 9)),
        profile(11, "a", 20),
        profile(14, "a", 35),
        profile(10, "b", None),
        profile(14, "b", -1),
    ],
}

EXPECTED = {
    "validate_feed": [
        (day(10), "lp", "no_tracks", 2),
        (day(11), "lp", "no_tracks", 1),
        (day(10), "s", "no_name", 2),
        (day(10), "s", "no_cover", 2),
    ],
    "lookup_backlog": [
        ("tracks", "lp", day(10), 1),
        ("tracks", "lp", day(11), 1),
        ("artist", "b", day(10), 1),
    ],
    "late_landing_report": [
        ("release_pages", day(10), 2, 1, 2, 1),
        ("release_pages", day(11), 1, 0, 0, 1),
        ("release_pages", day(14), 1, 0, 0, 1),
        ("artist_profiles", day(10), 3, 0, 0, 3),
        ("artist_profiles", day(11), 1, 0, 0, 1),
        ("artist_profiles", day(14), 2, 0, 0, 2),
    ],
    "already_stored_albums": [("lp", day(3), 2, day(11), False, True, True)],
    "suppressed_singles": [("t2", "Two", day(10), "s", 2, day(3))],
    "artist_name_variants": [("a", 2, 7, "A", 6, "Ann")],
    "feed_runs": [
        ("lp", 1, day(10), day(11), 2, 0),
        ("s", 1, day(10), day(10), 1, 1),
        ("s", 2, day(14), day(14), 1, 0),
        ("mix", 1, day(14), day(14), 1, 1),
    ],
    "feed_churn": [
        (day(10), 2, 2, 0, 0, 0),
        (day(11), 1, 0, 1, 0, 1),
        (day(14), 2, 1, 0, 1, 1),
    ],
    "popularity_history": [("a", day(10), day(14), 20, 2), ("a", day(14), None, 35, 1)],
    "popularity_movers": [(day(14), 1, "a", "Ann", 35, day(11), 15)],
    "catalog_orphans": [
        ("artist_genre", "artist_id", "ghost", "jazz"),
        ("album_artist", "artist_id", "ghost", "lost"),
        ("album_track", "track_id", "gone", "re"),
    ],
    "unannounced_items": [
        ("album", "void", "Void", day(3), 0, "no_link"),
        ("album", "lost", "Lost", day(4), 1, "artists_missing"),
    ],
    "tracklist_audit": [
        ("lp", 2, 0, 0, 0, 0, 1, True),
        ("re", 3, 1, 1, 2, 1, 0, False),
        ("void", 0, 0, 0, 0, 0, 0, False),
        ("lost", 0, 0, 0, 0, 0, 0, False),
    ],
    "duplicate_albums": [("lp", "lp", 2, 0), ("re", "lp", 2, 6)],
    "recipient_audit": [
        ("fan@a.example", 3, 2, "Al", True),
        ("", 1, 0, None, False),
        ("x@y", 1, 1, "X", False),
    ],
    "singles_on_albums": [("lp", 2, 1, "t1", 2), ("re", 3, 1, "t3", 0)],
    "release_lag": [
        ("album", day(1), "day", 1, 2, 2.0, 2),
        ("album", day(1), "invalid", 2, None, None, None),
        ("album", day(8), "month", 1, 39, 39.0, 39),
        ("single", day(1), "year", 1, 0, 0.0, 0),
        ("single", day(8), "year", 1, 8, 8.0, 8),
    ],
    "artist_discography": [
        ("a", "Ann", 2, 2, 1, 0, day(1), day(9)),
        ("b", "Bo", 0, 2, 2, 2, day(1), day(9)),
        ("c", None, 0, 0, 0, 0, None, None),
    ],
    "artist_collaborations": [("a", "b", 1, 1, 1 / 3)],
    "genre_weekly_trends": [
        (day(1), "folk", 1, 1, 1.0, 2),
        (day(1), "pop", 1, 1, 1.0, 2),
        (day(8), "folk", 1, 0, 0.5, -1),
        (day(8), "pop", 1, 1, 1.0, 0),
    ],
    "genre_top_releases": [
        *((day(1), genre, "album", 1, "lp", "Echo", 10) for genre in ("folk", "pop")),
        *((day(1), genre, "single", 1, "t1", "One", 90) for genre in ("folk", "pop")),
        *((day(8), genre, "album", 1, "re", " ECHO ", 10) for genre in ("folk", "pop")),
        (day(8), "pop", "single", 1, "t3", "Three", 90),
    ],
    "genre_pairs": [("folk", "pop", 1, 0.5, 1.5)],
    "send_calendar": [
        (day(1), 0, 1, False, True, True),
        (day(3), 1, 0, True, False, True),
        (day(9), 1, 1, True, True, True),
        *((day(number), 0, 0, False, False, False) for number in (2, 4, 5, 6, 7, 8)),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("reports"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, folder, name):
    assert collect_sorted_rows(find_queries()[name](spark, folder)) == sorted(
        EXPECTED[name], key=repr
    )
