"""Sort keys expressed as structs, for use with ``min`` and ``sort_array``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    asc,
    collect_list,
    desc_nulls_last,
    expr,
    sort_array,
    struct,
)


def nulls_last_key(*columns: str) -> Column:
    """Build a struct of the given columns that sorts ascending with nulls last."""
    fields = ", ".join(
        f"`{name}` IS NULL AS `{name}_is_null`, `{name}`" for name in columns
    )
    return expr(f"struct({fields})")


def credit_sort_key(*payload: str | Column) -> Column:
    """Build a struct that sorts artists by popularity descending (nulls last), then by id."""
    return struct(
        expr("popularity IS NULL AS unrated"),
        expr("-CAST(popularity AS BIGINT) AS obscurity"),
        "artist_id",
        *payload,
    )


def most_popular_first(tie_breaker: str) -> list[Column]:
    """Return the digest's sort order: popularity descending (nulls last), then ``tie_breaker``."""
    return [desc_nulls_last("popularity"), asc(tie_breaker)]


def collect_sorted(element: str | Column) -> Column:
    """Aggregate a group's elements into an ascending array, independent of input order."""
    return sort_array(collect_list(element))
