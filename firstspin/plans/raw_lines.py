"""Jobs that parse raw JSON lines and quarantine invalid records."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from firstspin.functions.documents import is_blank
from firstspin.operators.keys import new_rows
from firstspin.operators.parsing import (
    select_valid_responses,
    classify_lines,
    select_validation_results,
)
from firstspin.plans.completion import LateArrivalIngestor
from firstspin.plans.ingest import IngestReport, ingest_batch
from firstspin.runtime.staging import stage, staging_scope
from firstspin.schemas import (
    CATALOG,
    RESPONSES,
    TEXT,
    TIMESTAMP_NTZ,
    Tables,
    build_struct,
)
from firstspin.sources.catalog import Catalog
from firstspin.sources.json_lines import read_lines, stream_lines
from firstspin.sources.tables import read_output
from firstspin.streaming.runner import Schedule, start_foreach_batch

QUARANTINE = build_struct(
    file=TEXT, kind=TEXT, reason=TEXT, body=TEXT, landed_at=TIMESTAMP_NTZ
)


def ingest_json_files(
    folder: str, catalog: Catalog, quarantine_path: str, limit: int | None = None
) -> IngestReport:
    """Ingest a folder of JSON Lines files, parsing each line once.

    Rejected lines are not ingested. Non-blank ones are written to ``quarantine_path`` with the
    rejection reason. Rerunning the job does not quarantine the same line again.
    """
    with staging_scope():
        return ingest_batch(
            _parse_and_quarantine(read_lines(catalog.spark, folder), quarantine_path),
            catalog,
            limit,
        )


def ingest_new_json_files(
    folder: str,
    catalog: Catalog,
    quarantine_path: str,
    state_path: str,
    collected_on: date | None = None,
) -> IngestReport:
    """Ingest like ``ingest_json_files``, skipping files already processed by a successful run.

    Progress is checkpointed under ``state_path``. Late-arriving track lists and profiles complete
    releases from earlier files (see ``LateArrivalIngestor``). If a run fails, the next run
    reprocesses its files.
    """
    spark = catalog.spark
    ingestor = LateArrivalIngestor(catalog, late_popularity=False)
    reports = []

    def process_batch(lines: DataFrame, _batch_id: int) -> None:
        with staging_scope():
            reports.append(
                ingestor.ingest(
                    _parse_and_quarantine(lines, quarantine_path), collected_on
                )
            )

    schedule = Schedule(f"{state_path}/progress")
    start_foreach_batch(
        stream_lines(spark, folder), process_batch, schedule
    ).awaitTermination()
    return IngestReport(
        keys_offered={
            name: sum(report.keys_offered[name] for report in reports)
            for name in CATALOG
        },
        rows_added={
            name: sum(report.rows_added[name] for report in reports) for name in CATALOG
        },
    )


def _parse_and_quarantine(lines: DataFrame, quarantine_path: str) -> Tables:
    """Return the valid responses and quarantine any rejected lines not already recorded."""
    rejected_body = when(col("reason").isNotNull(), col("body"))
    classified = stage(classify_lines(lines).withColumn("body", rejected_body))

    rejects = classified.filter(~is_blank(col("body")))
    quarantined = read_output(lines.sparkSession, quarantine_path, QUARANTINE)
    new_rejects = new_rows(rejects, quarantined, ["file", "body"])
    new_rejects.to(QUARANTINE).write.mode("append").parquet(quarantine_path)
    return {
        spec.table: select_valid_responses(classified.drop("file"), spec)
        for spec in RESPONSES
    }


def write_lines_by_verdict(
    lines: DataFrame, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Write all lines to a new folder in a single pass, partitioned by validation result.

    Return the ``verdict=accepted`` and ``verdict=quarantined`` partitions, in that order.
    """
    validated = select_validation_results(classify_lines(lines))
    verdict = when(col("reason").isNull(), "accepted").otherwise("quarantined")
    validated.withColumn("verdict", verdict).write.partitionBy("verdict").parquet(
        folder
    )
    accepted, quarantined = (
        read_output(lines.sparkSession, f"{folder}/verdict={name}", validated.schema)
        for name in ("accepted", "quarantined")
    )
    return accepted.drop("reason"), quarantined
