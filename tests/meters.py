"""Context managers that capture Spark input, shuffle and result-size metrics in tests."""

from contextlib import contextmanager
from itertools import takewhile
from types import SimpleNamespace

from firstspin.runtime import files

_READ_AHEAD = "io.file.buffer.size"
_VECTORED_READS = "parquet.hadoop.vectored.io.enabled"
# Upper bound on the metadata overhead in each task result.
_TASK_REPORT_BYTES = 20_000


def _stages(spark):
    context = spark._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = context.statusStore().stageList(None, False, False, no_quantiles, None)
    return spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(stages)


def _input_by_stage(spark) -> dict:
    return {
        stage.stageId(): (stage.inputBytes(), stage.inputRecords())
        for stage in _stages(spark)
    }


def _files_listed(spark) -> int:
    metrics = spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics
    return metrics.METRIC_FILES_DISCOVERED().getCount()


@contextmanager
def _exact_reads(spark):
    """Disable Parquet vectored reads, which input metrics do not count, and reduce read-ahead."""
    fs_conf = files.resolve_hadoop_path(spark, "file:/")[0].getConf()
    original_buffer_size = fs_conf.get(_READ_AHEAD)
    spark.conf.set(_VECTORED_READS, "false")
    fs_conf.set(_READ_AHEAD, "512")
    try:
        yield
    finally:
        spark.conf.unset(_VECTORED_READS)
        fs_conf.set(_READ_AHEAD, original_buffer_size)


@contextmanager
def metered(spark):
    """Yield metrics populated on exit: ``bytes`` and ``rows`` read by tasks, and files ``listed``."""
    metrics = SimpleNamespace()
    prior_stages = _input_by_stage(spark)
    listed_before = _files_listed(spark)
    with _exact_reads(spark):
        yield metrics
    new_inputs = [
        counts
        for stage_id, counts in _input_by_stage(spark).items()
        if stage_id not in prior_stages
    ]
    metrics.bytes, metrics.rows = map(sum, zip((0, 0), *new_inputs))
    metrics.listed = _files_listed(spark) - listed_before


@contextmanager
def traffic(spark):
    """Yield metrics populated on exit: ``shuffled_rows`` and row bytes ``collected`` to the driver."""
    metrics = SimpleNamespace()
    last_stage_id = next((stage.stageId() for stage in _stages(spark)), -1)
    yield metrics
    new_stages = list(
        takewhile(lambda stage: stage.stageId() > last_stage_id, _stages(spark))
    )
    metrics.shuffled_rows = sum(stage.shuffleWriteRecords() for stage in new_stages)
    result_sizes = (
        stage.resultSize() - _TASK_REPORT_BYTES * stage.numTasks()
        for stage in new_stages
    )
    metrics.collected = sum(max(0, size) for size in result_sizes)
