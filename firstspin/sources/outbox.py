"""Outbox tables of emails for a mail system to send, partitioned by run date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr

from firstspin.schemas import DELIVERIES, MESSAGES, PERSONAL_MESSAGES
from firstspin.sources.batch_tables import DatedTable


class Outbox:
    """Stores one digest per date in ``messages`` and its recipient addresses in ``deliveries``.

    ``personal`` stores digests personalized for a single recipient.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._messages = DatedTable(spark, f"{root}/messages", MESSAGES)
        self._deliveries = DatedTable(spark, f"{root}/deliveries", DELIVERIES)
        self.personal = DatedTable(spark, f"{root}/personal", PERSONAL_MESSAGES)

    def messages(self) -> DataFrame:
        return self._messages.read()

    def deliveries(self) -> DataFrame:
        return self._deliveries.read()

    def envelopes(self) -> DataFrame:
        """Join deliveries to message headers, broadcasting the headers (one small row per date)."""
        return self.deliveries().join(
            broadcast(self.messages().drop("html")), "run_date"
        )

    def write(self, messages_df: DataFrame, deliveries_df: DataFrame) -> None:
        """Queue messages and deliveries, overwriting only the run dates present in the input.

        Deliveries are written first, so a message is never visible without its recipients.
        """
        self._deliveries.replace(deliveries_df)
        num_partitions = self.spark.sparkContext.defaultParallelism
        self._messages.replace(messages_df.repartition(num_partitions, "run_date"))

    def summary(self) -> DataFrame:
        """Count messages, deliveries, and shown and omitted cards per run date."""
        messages_by_date = self.messages().groupBy("run_date")
        deliveries_df = (
            self.deliveries().groupBy("run_date").agg(count("*").alias("deliveries"))
        )
        return (
            messages_by_date.agg(
                count("*").alias("messages"),
                expr("sum(album_cards + single_cards - cards_omitted) AS cards_shown"),
                F.sum("cards_omitted").alias("cards_omitted"),
            )
            .join(deliveries_df, "run_date")
            .select(
                "run_date", "messages", "deliveries", "cards_shown", "cards_omitted"
            )
        )
