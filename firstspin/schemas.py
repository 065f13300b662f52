"""Explicit schemas for all input and stored data. Schemas are never inferred."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

Tables = Mapping[str, DataFrame]

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def drop_fields(schema: DataType, field_names: Collection[str]) -> DataType:
    """Return the schema with the named fields removed at every nesting level."""
    match schema:
        case StructType():
            remaining_fields = (
                field for field in schema if field.name not in field_names
            )
            return build_struct(
                **{
                    field.name: drop_fields(field.dataType, field_names)
                    for field in remaining_fields
                }
            )
        case ArrayType():
            return ArrayType(drop_fields(schema.elementType, field_names))
    return schema


@dataclass(frozen=True)
class ResponseSpec:
    """Definition of a response type returned by the music service API.

    ``request`` lists the fields that identify the originating request. A response without them
    cannot be matched to a request and is rejected.
    """

    kind: str
    table: str
    schema: StructType
    request: tuple[str, ...]

    @property
    def landed_schema(self) -> StructType:
        return StructType([*self.schema, StructField("landed_at", TIMESTAMP_NTZ)])


@dataclass(frozen=True)
class CatalogTable:
    """Definition of a stored table. In the seven catalog tables, ``key`` is unique and non-null."""

    schema: StructType
    key: tuple[str, ...]
    partition_by: tuple[str, ...] = ()


_CREDITS = ArrayType(build_struct(id=TEXT, name=TEXT))
_RELEASE = build_struct(
    id=TEXT,
    album_type=TEXT,
    name=TEXT,
    release_date=TEXT,
    images=ArrayType(build_struct(url=TEXT)),
    artists=_CREDITS,
)
_TRACK = build_struct(
    id=TEXT, name=TEXT, track_number=INT, preview_url=TEXT, artists=_CREDITS
)

RELEASE_PAGE = ResponseSpec(
    kind="release_page",
    table="release_pages",
    schema=build_struct(
        collection_date=DATE,
        page_offset=LONG,
        albums=build_struct(items=ArrayType(_RELEASE)),
    ),
    request=("collection_date", "page_offset"),
)
TRACK_PAGE = ResponseSpec(
    kind="track_page",
    table="track_pages",
    schema=build_struct(release_id=TEXT, items=ArrayType(_TRACK)),
    request=("release_id",),
)
ARTIST_PROFILE = ResponseSpec(
    kind="artist_profile",
    table="artist_profiles",
    schema=build_struct(
        collection_date=DATE, artist_id=TEXT, popularity=INT, genres=ArrayType(TEXT)
    ),
    request=("collection_date", "artist_id"),
)
RESPONSES = (RELEASE_PAGE, TRACK_PAGE, ARTIST_PROFILE)

# Listed in ingest write order: every table comes after its parent tables.
CATALOG = {
    "albums": CatalogTable(
        build_struct(
            album_id=TEXT,
            collection_date=DATE,
            name=TEXT,
            release_date=TEXT,
            image_url=TEXT,
        ),
        key=("album_id",),
        partition_by=("collection_date",),
    ),
    "artists": CatalogTable(
        build_struct(artist_id=TEXT, name=TEXT, popularity=INT), key=("artist_id",)
    ),
    "artist_genre": CatalogTable(
        build_struct(artist_id=TEXT, genre=TEXT), key=("artist_id", "genre")
    ),
    "album_artist": CatalogTable(
        build_struct(album_id=TEXT, artist_id=TEXT), key=("album_id", "artist_id")
    ),
    "tracks": CatalogTable(
        build_struct(
            track_id=TEXT,
            single_collection_date=DATE,
            name=TEXT,
            preview_url=TEXT,
            single_track_number=INT,
            single_release_date=TEXT,
            single_image_url=TEXT,
        ),
        key=("track_id",),
        partition_by=("single_collection_date",),
    ),
    "track_artist": CatalogTable(
        build_struct(track_id=TEXT, artist_id=TEXT), key=("track_id", "artist_id")
    ),
    "album_track": CatalogTable(
        build_struct(album_id=TEXT, track_id=TEXT, track_number=INT),
        key=("album_id", "track_id"),
    ),
}

# Records that a late-arriving response can still complete, keyed by the ID in that response.
PENDING_TABLES = {
    "sightings": CatalogTable(
        build_struct(
            release_id=TEXT,
            collection_date=DATE,
            feed_pos=LONG,
            album_type=TEXT,
            name=TEXT,
            release_date=TEXT,
            image_url=TEXT,
            artists=_CREDITS,
        ),
        key=("release_id", "feed_pos"),
    ),
    "credits": CatalogTable(
        build_struct(artist_id=TEXT, collection_date=DATE, feed_pos=LONG, name=TEXT),
        key=("artist_id",),
        partition_by=("collection_date",),
    ),
    "unrated_artists": CatalogTable(
        build_struct(artist_id=TEXT, added_on=DATE), key=("artist_id",)
    ),
}

# The parent table referenced by each foreign key column in the link tables.
PARENT_TABLE = {"album_id": "albums", "track_id": "tracks", "artist_id": "artists"}

LANDED_LINES = build_struct(line_id=LONG, kind=TEXT, body=TEXT, landed_at=TIMESTAMP_NTZ)
IMPORTED_ARTISTS = build_struct(
    import_id=LONG, name=TEXT, genres=ArrayType(TEXT), collaborators=ArrayType(TEXT)
)
ARCHIVE_CREDITS = build_struct(
    credit_id=LONG, track_id=TEXT, artist_id=TEXT, name=TEXT, genres=ArrayType(TEXT)
)
RECIPIENTS = build_struct(email_address=TEXT, name=TEXT)
INTERESTS = build_struct(address=TEXT, genre=TEXT)
MESSAGES = build_struct(
    run_date=DATE,
    subject=TEXT,
    from_address=TEXT,
    to_address=TEXT,
    album_cards=LONG,
    single_cards=LONG,
    cards_omitted=LONG,
    html=TEXT,
)
DELIVERIES = build_struct(run_date=DATE, address=TEXT)
PERSONAL_MESSAGES = build_struct(
    run_date=DATE,
    subject=TEXT,
    from_address=TEXT,
    to_address=TEXT,
    cards=ArrayType(build_struct(rank=LONG, kind=TEXT, item_id=TEXT, popularity=INT)),
    html=TEXT,
)

_CARD_ARTISTS = ArrayType(build_struct(artist_id=TEXT, name=TEXT))
NESTED_CARDS = build_struct(
    kind=TEXT,
    item_id=TEXT,
    run_date=DATE,
    name=TEXT,
    release_date=TEXT,
    image_url=TEXT,
    preview_url=TEXT,
    popularity=INT,
    artists=_CARD_ARTISTS,
    genres=ArrayType(TEXT),
    tracks=ArrayType(
        build_struct(
            track_id=TEXT,
            track_number=INT,
            name=TEXT,
            preview_url=TEXT,
            guests=_CARD_ARTISTS,
        )
    ),
)
