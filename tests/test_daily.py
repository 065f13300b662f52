"""Tests for the daily job, outbox and CLI. All email addresses are synthetic."""

import json
from datetime import date, timedelta

import duckdb
import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from firstspin.cli import main
from firstspin.plans.announce import MailingConfig, announce
from firstspin.plans.daily import run_daily
from firstspin.queries.digest import RAW_RUN_DATES, daily_run_from_json
from firstspin.queries.responses import PARSED_LINES_CTES
from firstspin.queries.shared_sql import ITEMS_CTE, CANDIDATE_CTES
from firstspin.schemas import CATALOG, NESTED_CARDS, RESPONSES
from firstspin.sources.batch_tables import DatedTable
from firstspin.sources.catalog import Catalog
from firstspin.sources.outbox import Outbox
from firstspin.sources.tables import read_tables, table_path
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    album,
    append_rows,
    day,
    listing,
    page,
    profile,
    release,
    collect_sorted_rows,
    single,
    track,
)

MAILING = MailingConfig("digest@example.com")


@pytest.fixture
def places(make_folder, tmp_path):
    landing = make_folder(
        release_pages=[
            page(3, release("lp")),
            page(4, release("lp"), release("s", "single")),
        ],
        track_pages=[
            listing("lp", track("t1")),
            listing("s", track("t2"), track("t3")),
        ],
        artist_profiles=[profile(3, "a", 50)],
        recipients=[
            ("fan@example.com", "Fan"),
            ("fan@example.com", None),
            (None, "Nobody"),
        ],
    )
    return {
        "landing": landing,
        "catalog": str(tmp_path / "catalog"),
        "recipients": table_path(landing, "recipients"),
        "outbox": str(tmp_path / "outbox"),
    }


def test_daily_announcement_is_idempotent(spark, places):
    reports = [
        run_daily(spark, day(n), mailing=MAILING, **places) for n in (3, 4, 4, 5)
    ]
    assert [report.announced for report in reports] == [True, True, True, False]
    assert [report.ingest.rows_added["tracks"] for report in reports] == [1, 2, 0, 0]

    outbox = Outbox(spark, places["outbox"])
    assert collect_sorted_rows(outbox.messages().drop("html")) == [
        (day(3), "New Releases", MAILING.sender, MAILING.sender, 1, 0, 0),
        (day(4), "New Releases", MAILING.sender, MAILING.sender, 0, 2, 0),
    ]
    addresses = [MAILING.sender, "fan@example.com", "fan@example.com"]
    assert collect_sorted_rows(outbox.deliveries()) == [
        (day(n), address) for n in (3, 4) for address in addresses
    ]
    assert "fan@" not in str(outbox.messages().collect())


def test_missing_recipient_table_fails_before_any_write(spark, places, tmp_path):
    places["recipients"] = str(tmp_path / "nowhere")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run_daily(spark, day(3), mailing=MAILING, **places)
    assert not list(tmp_path.iterdir())


def test_failed_ingest_does_not_write_outbox(spark, places, tmp_path, monkeypatch):
    assert not run_daily(spark, day(1), mailing=MAILING, **places).announced
    original_publish = Catalog.publish

    def fail_on_tracks(catalog, name, segment):
        if name == "tracks":
            raise OSError("made-up failure")
        original_publish(catalog, name, segment)

    monkeypatch.setattr(Catalog, "publish", fail_on_tracks)
    with pytest.raises(OSError, match="made-up failure"):
        run_daily(spark, day(3), mailing=MAILING, **places)
    assert not (tmp_path / "outbox").exists()


def test_rerun_replaces_only_its_own_date(spark, awkward_folder, tmp_path):
    tables = read_tables(spark, awkward_folder)
    outbox = Outbox(spark, str(tmp_path))
    run_dates = announce(tables, tables["recipients"], outbox, MAILING)
    other_dates_filter = f"run_date != '{day(3)}'"
    before = collect_sorted_rows(outbox.envelopes().filter(other_dates_filter))

    empty_recipients = tables["recipients"].limit(0)
    corrected_mailing = MailingConfig("desk@example.com", "Correction")
    assert announce(tables, empty_recipients, outbox, corrected_mailing, day(3)) == [
        day(3)
    ]

    assert outbox.messages().count() == len(run_dates) > 1
    assert collect_sorted_rows(outbox.envelopes().filter(other_dates_filter)) == before
    rerun_df = outbox.envelopes().filter(f"NOT {other_dates_filter}")
    assert collect_sorted_rows(rerun_df, "address", "subject") == [
        ("desk@example.com", "Correction")
    ]


@pytest.fixture
def run(spark, capsys):
    """Provide a helper that runs a CLI command and returns its parsed JSON output."""

    def run_command(*args, **options):
        main(
            [
                *args,
                *(
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ),
            ]
        )
        return json.loads(capsys.readouterr().out or "null")

    return run_command


def test_late_page_in_stream_replaces_message_for_its_date(
    spark, places, tmp_path, run
):
    options = {**places, "sender": MAILING.sender, "state": tmp_path / "state"}
    run("stream", **options)
    append_rows(
        places["landing"], "release_pages", [page(3, release("late"), offset=10)]
    )
    run("stream", **options)

    messages = Outbox(spark, places["outbox"]).messages()
    assert collect_sorted_rows(messages, "run_date", "album_cards") == [
        (day(3), 2),
        (day(4), 0),
    ]


def test_cli_runs_jobs(spark, places, tmp_path, run):
    landing = places.pop("landing")
    catalog = places["catalog"]
    places["sender"] = MAILING.sender
    assert run("init", catalog=catalog)["albums"] == 0
    assert run("daily", run_date=day(3), landing=landing, limit=10, **places)[
        "announced"
    ]
    assert run("ingest", landing=landing, catalog=catalog)["rows_added"]["tracks"] == 2
    assert run("compact", catalog=catalog)["albums"] == {
        "files_merged": 0,
        "data_files": 1,
    }
    assert all(catalog in path for path in run("expired", catalog=catalog)["expired"])
    assert run("announce", **places) == {"announced": ["2024-01-03", "2024-01-04"]}

    run("query", "single_cards", tables=catalog, output=tmp_path / "cards")
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "cards")), "track_id"
    ) == [("t2",), ("t3",)]


def test_raw_files_are_ingested_exactly_once(spark, places, tmp_path, run, monkeypatch):
    del places["landing"]
    places |= {name: tmp_path / name for name in ("files", "state", "quarantine")}

    def write_raw_file(name, response, *rows):
        lines = [
            json.dumps(dict(zip(response.schema.names, row)), default=str)
            for row in rows
        ]
        file = places["files"] / f"kind={response.kind}" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text("\n".join([*lines, "", "{corrupted on purpose"]))
        return file

    def run_day(day_number):
        return run(
            "daily-json", run_date=day(day_number), sender=MAILING.sender, **places
        )

    release_pages, track_pages, _ = RESPONSES
    first_file = write_raw_file(
        "first", release_pages, page(3, release("lp"), release("s", "single"))
    )
    assert run_day(3)["announced"]
    first_file.write_text(first_file.read_text().replace('"lp"', '"never-read"'))

    write_raw_file("late", track_pages, listing("s", track("t")))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(Catalog, "publish")
        run_day(4)
    assert [run_day(5)["ingest"]["rows_added"]["tracks"] for _ in range(2)] == [1, 0]

    messages = Outbox(spark, places["outbox"]).messages()
    assert collect_sorted_rows(messages, "run_date", "album_cards", "single_cards") == [
        (day(3), 1, 0),
        (day(5), 0, 1),
    ]
    quarantined_df = spark.read.parquet(str(places["quarantine"]))
    assert collect_sorted_rows(quarantined_df, "kind") == [
        ("release_page",),
        ("track_page",),
    ]


def test_each_subscriber_gets_top_releases_in_their_genres(
    spark, make_folder, tmp_path, run
):
    indices = range(12)
    catalog = make_folder(
        albums=[album("lp"), album("old", 2)],
        tracks=[single(f"t{n}") for n in indices],
        artists=[(f"a{n}", "Name", n) for n in indices],
        artist_genre=[
            *((f"a{n}", "pop") for n in indices),
            ("a0", "folk"),
            ("a11", "folk"),
        ],
        album_artist=[("lp", "a0"), ("lp", "a5"), ("old", "a11")],
        track_artist=[(f"t{n}", f"a{n}") for n in indices],
    )
    outbox = Outbox(spark, str(tmp_path / "outbox"))

    def queue_digests(name, *interests):
        path = str(tmp_path / name)
        spark.createDataFrame(interests, "address string, genre string").write.parquet(
            path
        )
        paths = {"catalog": catalog, "interests": path, "outbox": tmp_path / "outbox"}
        run("personal", run_date=day(3), sender=MAILING.sender, **paths)
        return {
            message.to_address: message for message in outbox.personal.read().collect()
        }

    subscriptions = [("x", "pop"), ("x", "folk"), ("y", "folk"), ("z", "jazz")]
    messages = queue_digests(
        "first", *((f"{name}@a.example", genre) for name, genre in subscriptions)
    )
    assert {
        address: [card.item_id for card in message.cards]
        for address, message in messages.items()
    } == {
        "x@a.example": ["t11", "t10", "t9", "t8", "t7", "t6", "lp", "t5", "t4", "t3"],
        "y@a.example": ["t11", "lp", "t0"],
    }
    albums_html, singles_html = messages["y@a.example"].html.split(
        "<h2><u>Singles</u></h2>"
    )
    assert (albums_html.count("<table>"), singles_html.count("<table>")) == (1, 2)
    assert "x@a.example" not in str(messages["y@a.example"])
    assert not queue_digests("second", ("z@a.example", "jazz"))


def test_reexport_replaces_only_the_requested_date(spark, make_folder, tmp_path, run):
    catalog = make_folder(
        albums=[album("lp")],
        tracks=[single("t", 4, preview_url="p/t")],
        artists=[("a", "Ann", 5), ("g", "Gil", 9)],
        album_artist=[("lp", "a"), ("lp", "a")],
        album_track=[("lp", "t", 1)],
        track_artist=[("t", "g"), ("t", "g")],
    )
    run("export", catalog=catalog, cards=tmp_path / "cards")
    append_rows(catalog, "artist_genre", [("a", "folk"), ("g", "pop")])
    run("export", dates=day(3), catalog=catalog, cards=tmp_path / "cards")

    cards = DatedTable(spark, str(tmp_path / "cards"), NESTED_CARDS).read()
    assert collect_sorted_rows(cards, "item_id", *cards.columns[-5:]) == [
        (
            "lp",
            None,
            5,
            [("a", "Ann")],
            ["folk"],
            [("t", 1, "Song", "p/t", [("g", "Gil")])],
        ),
        ("t", "p/t", 9, [("g", "Gil")], [], []),
    ]


def test_daily_runs_from_json_match_cumulative_reference_ingest(spark, make_folder):
    rows = generate_edge_case_tables(seed=2)
    lines = [
        (*line, landed_at + timedelta(days=22))
        for *line, landed_at in rows["landed_lines"]
    ]
    folder, expected = make_folder(**rows | {"landed_lines": lines}), []
    with duckdb.connect() as conn:
        for name, table in [*zip(CATALOG, CATALOG), ("all_lines", "landed_lines")]:
            conn.read_parquet(f"{table_path(folder, table)}/*.parquet").create(name)
        for run_date in RAW_RUN_DATES:
            cutoff_date = date.max if run_date == RAW_RUN_DATES[-1] else run_date
            available_lines = conn.sql(
                f"FROM all_lines WHERE landed_at::DATE <= '{cutoff_date}'"
            )
            available_lines.create_view("landed_lines")
            for name, table in CATALOG.items():
                columns = ", ".join(
                    (
                        f"if({column} IS NULL, NULL, DATE '{run_date}')"
                        if column in table.partition_by
                        else column
                    )
                    for column in table.schema.names
                )
                conn.sql(
                    f"""INSERT INTO {name} WITH {PARSED_LINES_CTES}, {CANDIDATE_CTES} SELECT {columns}
                    FROM offered_{name} ANTI JOIN {name} USING ({", ".join(table.key)})"""
                )
            expected += conn.sql(f"""WITH {ITEMS_CTE}
                SELECT run_date, kind, item_id, name, popularity, rank
                FROM ranked JOIN items USING (run_date, kind, item_id)
                WHERE run_date = '{run_date}'""").fetchall()

    assert len({row[0] for row in expected}) == len(RAW_RUN_DATES)
    assert collect_sorted_rows(daily_run_from_json(spark, folder)) == sorted(
        expected, key=repr
    )
