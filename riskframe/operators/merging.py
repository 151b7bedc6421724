"""Change detection for incremental upserts into the bureau table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.columns import APPLICANT_ID, CREDIT_ID
from riskframe.session import prefilter_by_keys, snapshot

# Records are ordered by file extraction time, then by line within the file. The latest takes precedence.
RECENCY_COLUMNS = ("extracted_at", "line_id")


def with_merge_metadata(bureau: DataFrame) -> DataFrame:
    """Add the merge metadata columns, with their default values, to the initial bureau table."""
    return bureau.withColumns(
        {
            "line_id": F.lit(None).cast("long"),
            "extracted_at": F.lit(None).cast("timestamp_ntz"),
            "row_state": F.lit("kept"),
        }
    )


def get_records_to_upsert(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the latest incoming record for each credit, unless the existing record is at least as recent.

    Comparing against existing records makes the upsert idempotent and independent of file order. `row_state`
    is 'updated' for credits in the original table and 'inserted' for credits added by an incremental load.
    """
    recency = F.struct(*RECENCY_COLUMNS)
    latest_record = F.max_by(F.struct(*incoming_df.columns), recency).alias("record")
    latest_df = snapshot(
        incoming_df.groupBy(CREDIT_ID).agg(latest_record).select("record.*")
    )
    existing_state_df = (
        prefilter_by_keys(existing_df, latest_df.select(CREDIT_ID))
        .groupBy(CREDIT_ID)
        .agg(
            F.max(F.when(F.col("line_id").isNotNull(), recency)).alias(
                "stored_recency"
            ),
            F.bool_or(F.col("row_state") != "inserted").alias("is_original"),
        )
    )
    return (
        latest_df.join(existing_state_df, CREDIT_ID, "left")
        .where(F.col("stored_recency").isNull() | (recency > F.col("stored_recency")))
        .withColumn(
            "row_state", F.when(F.col("is_original"), "updated").otherwise("inserted")
        )
        .select(*existing_df.columns)
    )


def get_affected_applicants(
    credit_ids_df: DataFrame, before_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    """Return the distinct applicants linked to any of the given credits before or after a merge."""
    owners_df = before_df.select(CREDIT_ID, APPLICANT_ID).unionByName(
        after_df.select(CREDIT_ID, APPLICANT_ID)
    )
    affected_df = (
        prefilter_by_keys(owners_df, credit_ids_df)
        .distinct()
        .join(credit_ids_df, CREDIT_ID)
    )
    return (
        affected_df.where(F.col(APPLICANT_ID).isNotNull())
        .select(APPLICANT_ID)
        .distinct()
    )
