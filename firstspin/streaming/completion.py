"""Streaming ingest of release pages, track lists and artist profiles, including late arrivals."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from firstspin.plans.completion import LateArrivalIngestor
from firstspin.runtime.staging import stage, staging_scope
from firstspin.schemas import RESPONSES
from firstspin.streaming.ingest import start_catalog_stream
from firstspin.streaming.runner import Schedule, read_landing_stream


class CompletionIngest(LateArrivalIngestor):
    """A ``LateArrivalIngestor`` that streams from the three landing directories."""

    def start(
        self, releases_dir: str, tracks_dir: str, profiles_dir: str, schedule: Schedule
    ) -> StreamingQuery:
        streams = (
            read_landing_stream(
                self.spark, path, response, schedule.batch_bytes
            ).withColumn("kind", lit(response.kind))
            for response, path in zip(
                RESPONSES, [releases_dir, tracks_dir, profiles_dir]
            )
        )
        union_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), streams
        )
        return start_catalog_stream(union_df, self._run_batch, self.catalog, schedule)

    def _run_batch(self, batch_df: DataFrame, _batch_id: int) -> None:
        with staging_scope():
            staged_df, kind = stage(batch_df), col("kind")
            batch_tables = {
                response.table: staged_df.filter(kind == response.kind).to(
                    response.landed_schema
                )
                for response in RESPONSES
            }
            self.ingest(batch_tables)
