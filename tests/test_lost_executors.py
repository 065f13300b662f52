"""Test that results are unchanged when shuffle output is lost, as happens on executor failure."""

from contextlib import contextmanager
from threading import Event, Thread

import pytest

from firstspin.queries import find_queries
from tests.comparison import assert_same_table, run_sql, get_reference_sql

# Spark aborts a stage after four failed attempts, so stay one below that limit.
NUM_EXECUTOR_LOSSES = 3


@contextmanager
def losing_shuffle_output(spark):
    """Unregister all map output just after a stage finishes, up to NUM_EXECUTOR_LOSSES times."""
    map_output_tracker = spark._jsc.sc().env().mapOutputTracker()
    host = spark._jsc.sc().env().blockManager().blockManagerId().host()
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = Event()
    losses = []

    def inject_shuffle_loss():
        active_stages = set()
        while len(losses) < NUM_EXECUTOR_LOSSES and not stop_event.wait(0.002):
            previous_stages = active_stages
            active_stages = set(status_tracker.getActiveStageIds())
            if previous_stages - active_stages:
                map_output_tracker.removeOutputsOnHost(host)
                losses.append(previous_stages - active_stages)
                stop_event.wait(0.3)

    thread = Thread(target=inject_shuffle_loss)
    thread.start()
    try:
        yield losses
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "name", ["rank_releases", "new_artists", "collaboration_components"]
)
def test_result_is_unchanged_after_shuffle_output_loss(spark, awkward_folder, name):
    query = find_queries()[name]
    with losing_shuffle_output(spark) as losses:
        result = query(spark, awkward_folder).toArrow()
    assert losses
    assert_same_table(result, run_sql(get_reference_sql(query), awkward_folder))
