import pytest

from firstspin.operators.cards import album_cards, flatten_cards, single_cards
from firstspin.operators.credits import build_card_index, rank_releases
from firstspin.operators.digest import build_digest
from firstspin.operators.render import render_album_cards, render_single_cards
from firstspin.sources.tables import read_tables
from tests.builders import (
    album,
    album_track_row,
    day,
    collect_sorted_rows,
    single,
    write_tables,
)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = write_tables(
        tmp_path_factory.mktemp("catalog"),
        albums=[
            album("duo", name="R&B <Live>", image_url="c?a=1&b='2'"),
            album("solo"),
            album("bare", name=None),
            album("lost"),
        ],
        artists=[
            ("a", "Ann", 10),
            ("b", "Bo", 90),
            ("c", "Ann", 99),
            ("d", "Di", 80),
            ("e", None, None),
        ],
        artist_genre=[
            ("b", "rock"),
            ("b", "pop"),
            ("a", "pop"),
            ("a", "folk"),
            ("c", "jazz"),
        ],
        album_artist=[
            ("duo", "a"),
            ("duo", "b"),
            ("solo", "d"),
            ("bare", "e"),
            ("lost", "?"),
        ],
        tracks=[
            album_track_row("t10", "Ten", preview_url=""),
            album_track_row("t2", '"Two"', preview_url="p/2"),
            album_track_row("t0", "Hidden"),
            single("s", 4, "Hit &amp; Miss", preview_url="p/s"),
        ],
        album_track=[
            ("duo", "t10", 10),
            ("duo", "t2", 2),
            ("duo", "t0", None),
            ("solo", "t2", 1),
        ],
        track_artist=[
            ("t10", "b"),
            ("t2", "a"),
            ("t2", "c"),
            ("t0", "a"),
            ("s", "e"),
            ("s", "a"),
        ],
    )
    return read_tables(spark, folder)


def test_album_card_has_sorted_nested_arrays(tables):
    cards = {card.album_id: card for card in album_cards(tables).collect()}
    assert cards.keys() == {"duo", "solo", "bare"}

    duo = cards["duo"]
    assert [artist.artist_id for artist in duo.artists] == ["b", "a"]
    assert duo.genres == ["pop", "rock", "folk"]
    assert [track.track_number for track in duo.tracks] == [2, 10, None]
    assert [track.guests for track in duo.tracks] == [[("c", "Ann")], [], []]
    assert (cards["bare"].genres, cards["bare"].tracks) == ([], [])


def test_flattened_card_has_one_line_per_track(tables):
    duo = flatten_cards(album_cards(tables, day(3))).filter("album_id = 'duo'").first()
    assert duo.tracks == '2. "Two" ft. Ann\n10. Ten\n. Hidden'
    assert (duo.artists, duo.genres, duo.track_count) == (
        "Bo, Ann",
        "pop, rock, folk",
        3,
    )


def test_album_ranks_by_max_artist_popularity_excluding_guests(tables):
    ranked_df = rank_releases(build_card_index(tables, day(3)))
    assert collect_sorted_rows(ranked_df, "rank", "item_id", "popularity") == [
        (1, "duo", 90),
        (2, "solo", 80),
        (3, "bare", None),
    ]


def test_album_html_is_escaped_and_omits_missing_fields(tables):
    html = dict(render_album_cards(album_cards(tables)).collect())
    assert html["duo"] == (
        "<table><tr><td><img src='c?a=1&amp;b=&#39;2&#39;' width='300' height='300'></td><td>"
        "<h2>R&amp;B &lt;Live&gt;</h2><h3>by Bo, Ann</h3>"
        "<h4>2. <a href='p/2'>&quot;Two&quot;</a> ft. Ann</h4><h4>10. Ten</h4><h4>. Hidden</h4>"
        "<h3>Genres: pop, rock, folk</h3><h3>Released: 2024</h3></td></tr></table>"
    )
    assert html["bare"] == (
        "<table><tr><td></td><td><h2></h2><h3>by </h3><h3>Released: 2024</h3></td></tr></table>"
    )


def test_single_html_links_its_title(tables):
    assert render_single_cards(single_cards(tables)).first().html == (
        "<table><tr><td></td><td><h2><a href='p/s'>Hit &amp;amp; Miss</a></h2><h3>by Ann, </h3>"
        "<h3>Genres: folk, pop</h3><h3>Released: 2024</h3></td></tr></table>"
    )


def test_digest_counts_omitted_cards_and_drops_empty_sections(tables):
    html = dict(render_album_cards(album_cards(tables)).collect())
    digests = build_digest(tables, build_card_index(tables), "News & More", max_cards=2)
    albums_only, singles_only = digests.orderBy("run_date").collect()

    assert (albums_only.album_ids, albums_only.single_ids) == ("duo,solo", "")
    assert (albums_only.album_cards, albums_only.cards_omitted) == (3, 1)
    assert albums_only.html == (
        "<html><head></head><body><h1>News &amp; More</h1><h2><u>Albums</u></h2>"
        f"{html['duo']}{html['solo']}</body></html>"
    )
    assert (
        "Albums" not in singles_only.html
        and "<h2><u>Singles</u></h2>" in singles_only.html
    )


def test_digest_is_limited_to_100_cards_by_default(make_tables):
    indices = range(101)
    tables = make_tables(
        albums=[album(f"lp{n}") for n in indices],
        artists=[(f"a{n}", "Name", n or None) for n in indices],
        album_artist=[(f"lp{n}", f"a{n}") for n in indices],
    )
    (digest,) = build_digest(tables, build_card_index(tables)).collect()
    assert digest.album_ids.split(",") == [f"lp{n}" for n in range(100, 0, -1)]
    assert (digest.cards_omitted, digest.html.count("<table>")) == (1, 100)


def test_album_card_handles_thousands_of_tracks_and_artists(make_tables):
    indices = range(20_000)
    tables = make_tables(
        albums=[album("box")],
        artists=[(f"a{n}", f"Artist {n}", 1) for n in indices],
        album_artist=[("box", f"a{n}") for n in indices if n != 2],
        tracks=[album_track_row(f"t{n}") for n in indices],
        album_track=[("box", f"t{n}", n) for n in indices],
        track_artist=[(f"t{n}", f"a{n}") for n in indices],
    )
    lines = flatten_cards(album_cards(tables)).first().tracks.split("\n")
    assert lines == [
        f"{n}. Song" + (" ft. Artist 2" if n == 2 else "") for n in indices
    ]
