"""Builders for test rows. All names, addresses and documents in the tests are synthetic."""

from datetime import date, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from firstspin.schemas import CATALOG
from firstspin.sources.tables import SCHEMAS, table_path


def day(day_number: int) -> date:
    return date(2024, 1, 1) + timedelta(days=day_number - 1)


def at(day_number: int, hours: float = 6) -> datetime:
    return datetime(2024, 1, 1) + timedelta(days=day_number - 1, hours=hours)


def _credits(artists) -> list[dict]:
    return [{"id": artist_id, "name": artist_id.upper()} for artist_id in artists]


def release(release_id, album_type="album", artists=("a",), **fields) -> dict:
    return {
        "id": release_id,
        "album_type": album_type,
        "name": f"Title {release_id}",
        "release_date": "2024",
        "images": [{"url": f"cover/{release_id}"}],
        "artists": _credits(artists),
        **fields,
    }


def track(track_id, artists=("a",), **fields) -> dict:
    defaults = {"name": f"Song {track_id}", "track_number": 1, "preview_url": None}
    return {"id": track_id, **defaults, "artists": _credits(artists), **fields}


def page(day_number, *releases, offset=0, landed=None) -> tuple:
    return day(day_number), offset, {"items": list(releases)}, landed or at(day_number)


def listing(release_id, *tracks, landed=None) -> tuple:
    return release_id, list(tracks), landed or at(1)


def profile(day_number, artist_id, popularity, genres=(), landed=None) -> tuple:
    return (
        day(day_number),
        artist_id,
        popularity,
        list(genres),
        landed or at(day_number),
    )


def album(album_id, day_number=3, name="Title", image_url=None) -> tuple:
    return album_id, day(day_number), name, "2024", image_url


def album_track_row(track_id, name="Song", preview_url=None) -> tuple:
    return track_id, None, name, preview_url, None, None, None


def single(track_id, day_number=3, name="Song", preview_url=None) -> tuple:
    return track_id, day(day_number), name, preview_url, 1, "2024", None


def append_rows(folder, name: str, rows) -> str:
    """Append the rows to a table as one Parquet file and return the table's path."""
    schema = to_arrow_schema(SCHEMAS[name])
    path = Path(table_path(str(folder), name))
    path.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), path / f"{uuid4().hex}.parquet"
    )
    return str(path)


def write_tables(folder, **rows) -> str:
    for name in SCHEMAS:
        append_rows(folder, name, rows.pop(name, []))
    assert not rows, "unknown table"
    return str(folder)


def collect_sorted_rows(df, *columns) -> list[tuple]:
    """Collect the rows as plain tuples in a deterministic order."""
    selected = df.select(*columns) if columns else df
    return sorted(map(tuple, selected.collect()), key=repr)


def collect_catalog_rows(catalog) -> dict[str, list[tuple]]:
    return {name: collect_sorted_rows(catalog.read(name)) for name in CATALOG}
