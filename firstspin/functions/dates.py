"""Date and time expressions that do not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    datediff,
    expr,
    timestamp_seconds,
    trunc,
    unix_micros,
    when,
)

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_ISO_PERIOD_PATTERN = r"\A(?!0000)[0-9]{4}(-[0-9]{2}){0,2}\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_iso_date(text: Column) -> Column:
    """Parse a strict ``YYYY-MM-DD`` date, returning null if it is invalid."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def parse_period_start(text: Column) -> Column:
    """Return the first day of a ``YYYY-MM-DD``, ``YYYY-MM`` or ``YYYY`` period; null if invalid."""
    return when(text.rlike(_ISO_PERIOD_PATTERN), text.try_cast("date"))


def week_start(day: str | Column) -> Column:
    """Return the Monday on or before the given date."""
    return trunc(day, "week")


def days_late() -> Column:
    """Return the number of calendar days from a response's poll date to its arrival."""
    return datediff(col("landed_at").cast("date"), "collection_date")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds between two ``TIMESTAMP_NTZ`` values as a decimal."""
    return (end - start).cast("decimal(18,6)")


def ntz_to_instant(timestamp_ntz: Column) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to a ``TIMESTAMP``, as required by watermarks."""
    return timestamp_seconds(seconds_between(expr(_EPOCH), timestamp_ntz))


def instant_to_ntz(instant: Column) -> Column:
    """Convert a ``TIMESTAMP`` to a UTC ``TIMESTAMP_NTZ``. Inverse of ``ntz_to_instant``."""
    return expr(_EPOCH) + expr("INTERVAL '0.000001' SECOND") * unix_micros(instant)
