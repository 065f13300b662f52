"""Column expressions for releases, credits and artist profiles."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, get, when

ALBUM = "album"
SINGLE = "single"
DROPPED = "dropped"


def is_valid_release() -> Column:
    """Check that a feed entry has an id and its type is exactly ``album`` or ``single``."""
    return col("release_id").isNotNull() & col("album_type").isin(ALBUM, SINGLE)


def route() -> Column:
    """Classify a feed entry as ``album``, ``single`` or ``dropped``."""
    return when(is_valid_release(), col("album_type")).otherwise(DROPPED)


def cover_url(images: str | Column) -> Column:
    """Return the URL of the first (largest) image, or null if there are no images."""
    return get(images, 0)["url"]


def has_track_list() -> Column:
    """Check that a track page has an ``items`` array, even if empty. Reads its smallest field."""
    return col("items.track_number").isNotNull()


def has_valid_popularity() -> Column:
    """Check that a lookup returned a popularity within the service's range of 0 to 100."""
    return col("popularity").between(0, 100)


def first_landed_popularity() -> Column:
    """Aggregate to the earliest landed non-null popularity (lowest on ties), or null if none."""
    return expr(
        "(min(struct(landed_at, popularity)) FILTER (WHERE popularity IS NOT NULL)).popularity"
    )
