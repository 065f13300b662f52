"""Intermediate results, written to the shared folder named by ``spark.checkpoint.dir``.

A written table cuts lineage and outlives any executor. Unlike an RDD checkpoint it can be read
column by column, and the planner knows its true size when it chooses how to join it.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, wraps
from tempfile import TemporaryDirectory
from threading import Lock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from firstspin.runtime import files
from firstspin.runtime.settings import switched_on

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[ExitStack | None] = ContextVar("staging_scope", default=None)
_local_root_lock = Lock()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path on shared storage."""
    app_id = spark.sparkContext.applicationId
    return f"{_shared_root(spark)}/firstspin-{app_id}/{label}-{uuid4().hex}"


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    with _local_root_lock:
        return _local_root().name


@cache
def _local_root() -> TemporaryDirectory:
    """Return the local-mode fallback for the shared directory. It is deleted on process exit."""
    return TemporaryDirectory(prefix="firstspin-", ignore_cleanup_errors=True)


class Staged:
    """A DataFrame materialized once as Parquet in its own scratch directory.

    ``frame`` reads back the rows matching the ``keep`` predicate, and ``row_count`` counts them.
    That count and the ``metrics``, which aggregate over all input rows, are collected during the
    write without a second pass. ``codec`` overrides the session's compression codec.
    """

    def __init__(
        self,
        rows: DataFrame,
        keep: str = "true",
        codec: str | None = None,
        **metrics: Column,
    ):
        self._spark = rows.sparkSession
        self._folder = new_scratch_path(self._spark, "stage")
        if scope := _scope.get():
            scope.callback(self.discard)
        observation = Observation()
        metric_columns = [metric.alias(name) for name, metric in metrics.items()]
        observed = rows.observe(
            observation, expr(f"count_if({keep}) AS row_count"), *metric_columns
        )
        observed.filter(keep).write.parquet(self._folder, compression=codec)
        self.frame = self._spark.read.schema(rows.schema).parquet(self._folder)
        self.metrics = observation.get
        self.row_count: int = self.metrics["row_count"]

    @staticmethod
    def union(parts: Sequence["Staged"]) -> DataFrame:
        """Read staged results that share a schema in a single scan."""
        reader = parts[0]._spark.read.schema(parts[0].frame.schema)
        return reader.parquet(*(part._folder for part in parts))

    def discard(self) -> None:
        """Delete the staged directory. ``frame`` cannot be read afterwards."""
        fs, hadoop_path = files.resolve_hadoop_path(self._spark, self._folder)
        fs.delete(hadoop_path, True)


class IterationState:
    """Staged state for a loop in which each iteration depends only on the previous one."""

    def __init__(self):
        self._latest: Staged | None = None

    def save(self, rows: DataFrame, **metrics: Column) -> Staged:
        """Stage the new state and discard the previous one."""
        previous, self._latest = self._latest, Staged(rows, **metrics)
        if previous:
            previous.discard()
        return self._latest


def stage(rows: DataFrame) -> DataFrame:
    """Eagerly materialize ``rows`` so that they can be reused without recomputation."""
    return Staged(rows).frame


@contextmanager
def staging_scope() -> Iterator[None]:
    """Delete everything staged inside the block when it exits.

    Jobs that write their results run in a scope. Data staged outside a scope is retained, because
    a lazily evaluated result may still depend on it.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which each step's shuffle files are deleted as soon as it is staged."""
    return switched_on(spark, _SHUFFLE_CLEANUP_SETTING)


def staged_result[**P](job: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a multi-step job so that it runs eagerly and leaves only its result on disk.

    Each step's shuffle files are deleted as soon as it is staged, and intermediate results are
    deleted when the job ends. The final result is staged in the caller's scope.
    """

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        arg_values = (*args, *kwargs.values())
        spark = next(
            value.sparkSession for value in arg_values if isinstance(value, DataFrame)
        )
        caller_context = copy_context()
        with shuffle_cleanup(spark), staging_scope():
            return caller_context.run(stage, job(*args, **kwargs))

    return wrapper
