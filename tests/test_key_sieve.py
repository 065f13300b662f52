"""Test that KeyScanFilter filters large table scans without collecting all keys to the driver."""

from pyspark.sql.functions import col

from firstspin.functions.hashing import key_digest
from firstspin.operators.joins import KeyScanFilter
from firstspin.runtime.staging import Staged
from tests.meters import traffic
from tests.plans import final_plan


def make_keyed_rows(spark, num_rows, num_keys):
    return spark.range(0, num_rows, 1, 2).selectExpr(
        f"md5(string(id % {num_keys})) AS key"
    )


def test_filter_collects_only_a_few_bytes_per_distinct_key(spark):
    lookup_keys = Staged(make_keyed_rows(spark, 150_000, 50_000))
    table_df = make_keyed_rows(spark, 100_000, 100_000)
    digests_df = table_df.select(key_digest(col("key")).alias("digest"))
    with traffic(spark) as metrics:
        key_filter = KeyScanFilter(lookup_keys, "key")
        assert 50_000 <= key_filter.narrow(table_df, "key").count() < 50_500
        assert key_filter.among_digests(digests_df, "digest").count() == 50_000
    assert 0 < metrics.collected < 2 * 4 * 50_000


def test_filter_size_is_capped_without_false_negatives(spark):
    num_keys = 1_500_000
    key_filter = KeyScanFilter(Staged(spark.range(num_keys)), "id")
    with traffic(spark) as metrics:
        counts_df = (
            key_filter.narrow(spark.range(2 * num_keys), "id")
            .groupBy(col("id") < num_keys)
            .count()
        )
        positives = dict(counts_df.collect())
    assert positives[True] == num_keys and positives[False] < num_keys / 50
    assert metrics.collected < 2_500_000


def test_filtered_rows_are_not_broadcast_in_downstream_join(spark):
    lookup_keys = Staged(make_keyed_rows(spark, 5000, 5000))
    table = Staged(make_keyed_rows(spark, 20_000, 20_000))
    joined_df = lookup_keys.frame.join(
        KeyScanFilter(lookup_keys, "key").narrow(table.frame, "key"), "key"
    )
    assert final_plan(joined_df).count("BroadcastHashJoin") == 1
    assert joined_df.count() == 5000
