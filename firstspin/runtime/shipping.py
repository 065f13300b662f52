"""Make this package importable in Python tasks, whether or not the executors have it installed."""

from io import BytesIO
from pathlib import Path
from threading import Lock
from zipfile import ZIP_DEFLATED, ZipFile

from pyspark.sql import SparkSession

from firstspin.runtime import files
from firstspin.runtime.staging import new_scratch_path

_PACKAGE = Path(__file__).resolve().parents[1]
_lock = Lock()
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Zip the package sources and distribute them to the executors, once per application.

    Skipped if the package was imported from an archive, since that has already been submitted.
    """
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE.is_dir():
            return
        zip_buffer = BytesIO()
        with ZipFile(zip_buffer, "w", ZIP_DEFLATED, strict_timestamps=False) as archive:
            for source_file in _PACKAGE.rglob("*.py"):
                archive.write(source_file, source_file.relative_to(_PACKAGE.parent))
        zip_path = files.qualify_path(
            spark, f"{new_scratch_path(spark, 'sources')}.zip"
        )
        files.write_bytes(spark, zip_path, zip_buffer.getvalue())
        sc.addPyFile(zip_path)
        _shipped_app_ids.add(sc.applicationId)
