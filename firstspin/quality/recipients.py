"""Data quality checks for the manually maintained recipient list."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    translate,
    trim,
)

# No spaces, exactly one @, a non-empty local part and two or more dot-separated domain labels.
_EMAIL_PATTERN = r"\A[^ @]++@[^ @.]++(?:\.[^ @.]++)++\z"


def recipient_audit(recipients: DataFrame) -> DataFrame:
    """Count entries and validate the format of each address after trimming and ASCII lowercasing."""
    trimmed = trim(coalesce("email_address", lit("")))
    address = translate(trimmed, ascii_uppercase, ascii_lowercase)
    return (
        recipients.groupBy(address.alias("address"))
        .agg(
            count("*").alias("entries"),
            count_distinct("email_address").alias("spellings"),
            F.min("name").alias("name"),
        )
        .withColumn("well_formed", col("address").rlike(_EMAIL_PATTERN))
    )
