"""Temporary overrides of session settings, restored when the job ends."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

_lock = Lock()
_holders: Counter[tuple[str, str]] = Counter()
_previous_values: dict[tuple[str, str], str] = {}


@contextmanager
def switched_on(spark: SparkSession, setting: str) -> Iterator[None]:
    """Temporarily enable a boolean SQL setting. If jobs overlap, the last to exit restores it."""
    key = (spark._jsparkSession.sessionUUID(), setting)
    with _lock:
        if not _holders[key]:
            _previous_values[key] = spark.conf.get(setting)
            spark.conf.set(setting, "true")
        _holders[key] += 1
    try:
        yield
    finally:
        with _lock:
            _holders[key] -= 1
            if not _holders[key]:
                del _holders[key]
                spark.conf.set(setting, _previous_values.pop(key))
