"""The JSON documents here are made up for the tests, and many are corrupted on purpose."""

import json
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import raise_error

from firstspin.functions import outsized
from firstspin.operators.parsing import classify_lines, parse_responses
from firstspin.plans.ingest import ingest_batch
from firstspin.plans.raw_lines import ingest_json_files, write_lines_by_verdict
from firstspin.quality.census import profile_json_fields
from firstspin.schemas import ARTIST_PROFILE, RESPONSES
from firstspin.sources.catalog import init_catalog
from firstspin.sources.json_lines import land_lines, read_lines
from firstspin.sources.tables import read_table
from tests.builders import (
    at,
    collect_catalog_rows,
    day,
    collect_sorted_rows,
    track,
    write_tables,
)

VALID_BODY = '{"collection_date": "2024-01-24", "artist_id": "a"}'


def make_profile_line(fields: str) -> tuple[str, str]:
    return "artist_profile", f"{VALID_BODY[:-1]}, {fields}}}"


def tracks(items: str) -> tuple[str, str]:
    return "track_page", f'{{"release_id": "r", "items": {items}}}'


CASES = [
    ("artist_profile", VALID_BODY, None),
    ("artist_profile", f"\n\t {VALID_BODY}\r\n", None),
    (
        *make_profile_line(
            '"error": null, "Popularity": "high", "other": {"genres": 1}'
        ),
        None,
    ),
    (*make_profile_line('"popularity": "high", "popularity": 7'), None),
    (*make_profile_line('"popularity": -2147483648, "genres": [null, ""]'), None),
    (*tracks("null"), None),
    (*tracks('[null, {}, {"artists": [null, {"id": null}]}]'), None),
    ("Artist_Profile", None, "unknown_kind"),
    ("track_page", None, "empty"),
    ("track_page", " \t\r\n", "empty"),
    ("track_page", " ", "malformed"),
    ("artist_profile", VALID_BODY[:-1], "malformed"),
    ("artist_profile", VALID_BODY + " x", "malformed"),
    ("artist_profile", VALID_BODY + "]", "malformed"),
    ("artist_profile", VALID_BODY + ", 1]", "malformed"),
    ("artist_profile", f"{VALID_BODY},{VALID_BODY}", "malformed"),
    ("artist_profile", f"[{VALID_BODY}]", "malformed"),
    ("artist_profile", "null", "malformed"),
    ("artist_profile", VALID_BODY.replace('"', "'"), "malformed"),
    (*make_profile_line('"other": NaN'), "malformed"),
    (*make_profile_line('"popularity": 07'), "malformed"),
    (*make_profile_line('"other": "raw\ttab"'), "malformed"),
    (*make_profile_line('"error": false, "popularity": "high"'), "error_response"),
    (*make_profile_line('"popularity": "7"'), "wrong_type"),
    (*make_profile_line('"popularity": 7.5'), "wrong_type"),
    (*make_profile_line('"popularity": true'), "wrong_type"),
    (*make_profile_line('"popularity": 2147483648'), "wrong_type"),
    (*make_profile_line('"genres": "[]"'), "wrong_type"),
    (*make_profile_line('"genres": ["pop", 7]'), "wrong_type"),
    (*make_profile_line('"\\u0067enres": {}'), "wrong_type"),
    (*tracks("{}"), "wrong_type"),
    (*tracks("[[]]"), "wrong_type"),
    (*tracks('[{"id": "t"}, {"artists": [{"name": {"x": 1}}]}]'), "wrong_type"),
    ("artist_profile", VALID_BODY.replace("01-24", "02-30"), "wrong_type"),
    ("artist_profile", VALID_BODY.replace("01-24", "01-24T00:00"), "wrong_type"),
    ("artist_profile", VALID_BODY.replace("01-24", "01-24\\n"), "wrong_type"),
    ("artist_profile", '{"artist_id": 7}', "wrong_type"),
    ("artist_profile", VALID_BODY.replace("artist_id", "ARTIST_ID"), "missing_request"),
    (
        "release_page",
        '{"collection_date": "2024-01-24", "page_offset": null}',
        "missing_request",
    ),
    ("track_page", "{}", "missing_request"),
]


def nested(inner_json: str, levels: int = 1200) -> str:
    return '[{"k":' * (levels // 2) + inner_json + "}]" * (levels // 2)


# Fields that exceed Spark's parser depth or length limits, with the expected rejection reason.
OVERSIZED_CASES = {
    "deep": (f'"other": {nested("""[1, "]", {}]""")}, "popularity": 7', None),
    "deep but broken": (f'"other": {nested("[1,]")}', "malformed"),
    "deep and run together": (f'"other": {nested("1[]")}', "malformed"),
    "deep and unclosed": (f'"other": {nested("1")[:-1]}', "malformed"),
    "deep where text belongs": (f'"genres": {nested("1")}', "wrong_type"),
    "wide": (f'"other": [{"[], " * 900}0], "popularity": 7', None),
    "long number": (f'"other": -{"9" * 1200}.{"1" * 1200}, "popularity": 7', None),
    "long popularity": (f'"popularity": {"9" * 1200}', "wrong_type"),
    "long name": (f'"{"n" * 60_000}": 1, "popularity": 7', None),
    "long name with a tab": (f'"{"n" * 60_000}\t": 1', "malformed"),
}


@pytest.fixture(scope="module")
def reasons(spark, tmp_path_factory):
    lines = [(index, kind, body, at(24)) for index, (kind, body, _) in enumerate(CASES)]
    folder = write_tables(tmp_path_factory.mktemp("lines"), landed_lines=lines)
    classified = classify_lines(read_table(spark, folder, "landed_lines")).collect()
    return {(line.kind, line.body): line.reason for line in classified}


@pytest.mark.parametrize("kind, body, reason", CASES)
def test_classify_lines_assigns_expected_reason(reasons, kind, body, reason):
    assert reasons[kind, body] == reason


@pytest.mark.parametrize("response", RESPONSES, ids=lambda response: response.kind)
def test_responses_round_trip_through_json(
    spark, awkward_folder, make_tables, response
):
    source_df = read_table(spark, awkward_folder, response.table).select(
        *response.schema.names
    )
    bodies = [
        json.dumps(row.asDict(recursive=True), default=str)
        for row in source_df.collect()
    ]
    lines = [(index, response.kind, body, at(24)) for index, body in enumerate(bodies)]
    parsed_df = parse_responses(
        make_tables(landed_lines=lines)["landed_lines"], response
    )
    assert collect_sorted_rows(parsed_df, *source_df.columns) == collect_sorted_rows(
        source_df
    )


def test_oversized_fields_are_parsed_and_profiled_consistently(make_tables):
    digits = "7" * 50_000
    lines = [
        (n, *make_profile_line(fields), at(24))
        for n, (fields, _) in enumerate(OVERSIZED_CASES.values())
    ]
    lines.append(
        (
            len(lines),
            *make_profile_line(f'"genres": ["{digits}"], "popularity": 7'),
            at(24),
        )
    )
    lines_df = make_tables(landed_lines=lines)["landed_lines"]

    reasons = [
        line.reason for line in classify_lines(lines_df).orderBy("line_id").collect()
    ]
    assert reasons == [*(reason for _, reason in OVERSIZED_CASES.values()), None]
    parsed_df = parse_responses(lines_df, ARTIST_PROFILE)
    assert collect_sorted_rows(parsed_df, "popularity", "genres") == [(7, None)] * 4 + [
        (7, [digits])
    ]
    object_count = (
        profile_json_fields(lines_df).filter("path = 'artist_id'").first().line_count
    )
    assert object_count == len(lines) - reasons.count("malformed")


def test_long_shallow_pages_are_not_flattened(make_tables, monkeypatch):
    monkeypatch.setattr(
        outsized, "_flattened", lambda text: raise_error(text).cast("string")
    )
    tracks = [track(f"t{number}", "abc", name="[[[{{{") for number in range(600)]
    body = json.dumps({"release_id": "lp", "items": tracks})
    # The second line is intentionally truncated.
    lines = [
        (index, "track_page", text, at(24))
        for index, text in enumerate([body, body[:-9]])
    ]
    classified_df = classify_lines(make_tables(landed_lines=lines)["landed_lines"])
    assert collect_sorted_rows(classified_df, "line_id", "reason") == [
        (0, None),
        (1, "malformed"),
    ]


def test_profiling_handles_deep_nesting_without_stack_overflow(make_tables):
    line = (0, "k", f'{{"a": {nested("1", 100_000)}, "a": 1}}', at(24))
    field_stats_df = profile_json_fields(
        make_tables(landed_lines=[line])["landed_lines"]
    )
    assert collect_sorted_rows(field_stats_df, "path", "json_type") == [("a", "number")]


def test_each_line_is_either_accepted_or_quarantined(spark, awkward_folder, tmp_path):
    lines_df = read_table(spark, awkward_folder, "landed_lines")
    accepted_df, quarantined_df = write_lines_by_verdict(
        lines_df, str(tmp_path / "lines")
    )
    assert not accepted_df.isEmpty() and not quarantined_df.isEmpty()
    assert collect_sorted_rows(
        accepted_df.union(quarantined_df.drop("reason"))
    ) == collect_sorted_rows(lines_df)


def test_json_file_ingest_matches_batch_ingest(spark, awkward_folder, tmp_path):
    lines_df = read_table(spark, awkward_folder, "landed_lines")
    landing_dir = str(tmp_path / "files")
    quarantine_dir = str(tmp_path / "quarantine")
    file_catalog, batch_catalog = (
        init_catalog(spark, str(tmp_path / name)) for name in "ab"
    )
    land_lines(lines_df, landing_dir)
    for _ in range(2):
        ingest_json_files(landing_dir, file_catalog, quarantine_dir)
    ingest_batch(
        {kind.table: parse_responses(lines_df, kind) for kind in RESPONSES},
        batch_catalog,
    )

    assert collect_catalog_rows(file_catalog) == collect_catalog_rows(batch_catalog)
    rejected_df = classify_lines(lines_df).filter(
        r"reason IS NOT NULL AND body RLIKE '\\S'"
    )
    columns = ["kind", "reason", "body"]
    assert collect_sorted_rows(
        spark.read.parquet(quarantine_dir), *columns
    ) == collect_sorted_rows(rejected_df, *columns)


def test_multiline_body_is_not_split_into_documents(spark, make_tables, tmp_path):
    bodies = [
        f'{{"wrapper":\n{VALID_BODY}\n}}',
        VALID_BODY.replace('"a"', '"b"') + "\r\n",
    ]
    lines = [
        (index, "artist_profile", body, at(24, 1.5))
        for index, body in enumerate(bodies)
    ]
    land_lines(make_tables(landed_lines=lines)["landed_lines"], str(tmp_path))

    landed_df = read_lines(spark, str(tmp_path))
    assert landed_df.count() == 2
    parsed_df = parse_responses(landed_df, ARTIST_PROFILE)
    assert collect_sorted_rows(parsed_df, "artist_id", "landed_at") == [
        ("b", at(24, 1.5))
    ]


def test_missing_timestamp_defaults_to_file_mtime(spark, tmp_path):
    file = tmp_path / "kind=artist_profile" / "poll.jsonl"
    file.parent.mkdir()
    file.write_text(VALID_BODY)
    modified_at = datetime.fromtimestamp(file.stat().st_mtime, UTC).replace(tzinfo=None)

    (line,) = read_lines(spark, str(tmp_path)).collect()
    assert (line.kind, line.body) == ("artist_profile", VALID_BODY)
    assert abs(line.landed_at - modified_at).total_seconds() < 1


def test_profiling_traverses_nested_arrays_and_keeps_last_duplicate_key(make_tables):
    bodies = [
        '{"a": 1, "\\u0061": [[null, 2, 3.5], []]}',
        '{"a": []}',
        '{"a": 1} x',
        '{"a": NaN}',
    ]
    lines = [(index, "k", body, at(25 - index)) for index, body in enumerate(bodies)]
    assert collect_sorted_rows(
        profile_json_fields(make_tables(landed_lines=lines)["landed_lines"])
    ) == [
        ("k", "a", "array", 2, 2, day(24)),
        ("k", "a[]", "array", 1, 2, day(25)),
        ("k", "a[][]", "null", 1, 1, day(25)),
        ("k", "a[][]", "number", 1, 2, day(25)),
    ]
