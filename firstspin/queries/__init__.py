"""Query entry points: functions that take ``(spark, folder)`` and return a DataFrame.

``folder`` holds the input tables as ``<name>.parquet`` and is treated as read-only. Queries that
write operate on copies under ``spark.checkpoint.dir`` and return results read back from there.

Where a query can be expressed in DuckDB, the reference SQL follows the function as ``<NAME>_SQL``.
It is written independently of the Spark code, and the tests compare the two.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def find_queries() -> dict[str, Query]:
    """Return this package's public ``(spark, folder) -> DataFrame`` functions, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__, f"{__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public_definition = (
                function.__module__ == module_info.name and not name.startswith("_")
            )
            signature = inspect.signature(function)
            has_query_params = list(signature.parameters) == ["spark", "folder"]
            if (
                is_public_definition
                and has_query_params
                and signature.return_annotation is DataFrame
            ):
                queries[name] = function
    return queries
