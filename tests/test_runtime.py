from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from firstspin.runtime.concurrency import map_concurrently, run_concurrently
from firstspin.runtime.files import exists
from firstspin.runtime.settings import switched_on
from firstspin.runtime.staging import (
    Staged,
    new_scratch_path,
    stage,
    staged_result,
    staging_scope,
)
from tests.builders import collect_sorted_rows


def make_stub_cluster_session(conf: dict):
    """Return a stub cluster session with only the attributes needed to resolve a scratch path."""
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_path_is_unique_and_under_cluster_checkpoint_dir():
    spark = make_stub_cluster_session(
        {"spark.checkpoint.dir": "hdfs://namenode/shared/"}
    )
    assert new_scratch_path(spark, "x").startswith(
        "hdfs://namenode/shared/firstspin-app/x-"
    )
    assert new_scratch_path(spark, "x") != new_scratch_path(spark, "x")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_stub_cluster_session({}), "x")


def test_staged_metrics_include_filtered_out_rows(spark):
    staged = Staged(spark.range(10), keep="id > 7", total=F.sum("id"))
    assert (staged.row_count, staged.metrics["total"]) == (2, 45)
    assert collect_sorted_rows(staged.frame) == [(8,), (9,)]


def test_staging_scope_cleans_up_only_its_own_files_across_threads(spark):
    unscoped_df = stage(spark.range(1))
    with pytest.raises(KeyError), staging_scope():
        scoped_dfs = run_concurrently(
            spark, lambda: stage(spark.range(2)), lambda: stage(spark.range(3))
        )
        raise KeyError

    assert not any(exists(spark, file) for df in scoped_dfs for file in df.inputFiles())
    assert unscoped_df.count() == 1


def test_map_concurrently_propagates_exceptions(spark):
    assert map_concurrently(spark, lambda n: 6 // n, [2, 3]) == {2: 3, 3: 2}
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 6 // n, [2, 0])


def test_staged_result_deletes_intermediates_and_keeps_result_in_caller_scope(spark):
    intermediate_dfs = []

    @staged_result
    def double_ids(df):
        intermediate_dfs.append(stage(df))
        return intermediate_dfs[0].selectExpr("2 * id AS id")

    with staging_scope():
        result_df = double_ids(spark.range(2))
        assert not any(exists(spark, file) for file in intermediate_dfs[0].inputFiles())
        assert collect_sorted_rows(result_df) == [(0,), (2,)]
    assert not any(exists(spark, file) for file in result_df.inputFiles())


def test_config_is_restored_when_last_context_exits(session_with):
    conf_key = "spark.sql.caseSensitive"
    spark = session_with({conf_key: "false"})
    with switched_on(spark, conf_key):
        with switched_on(spark, conf_key):
            pass
        assert spark.conf.get(conf_key) == "true"
    assert spark.conf.get(conf_key) == "false"
