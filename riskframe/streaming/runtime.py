"""Source, sink and query helpers shared by all streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskframe.sources.schemas import SCHEMAS
from riskframe.sources.versioned import VersionedTable


def read_parquet_stream(
    spark: SparkSession, path: str, table: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Stream the Parquet files in a directory, oldest first, using the table's declared schema."""
    if path.rstrip("/").lower().endswith((".csv", ".csv.gz")):
        raise ValueError(f"Streams read Parquet files, but {table} is at {path}")
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    parent, _, name = path.rstrip("/").rpartition("/")
    # Use a glob pattern so the path can also be a single file, which the file source otherwise rejects.
    return reader.parquet(f"{parent or '.'}/{{{name}}}")


def deduplicate_stream(stream_df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Deduplicate a stream, keeping the first row to arrive for each key.

    Spark's streaming deduplication sends all rows with the same key to one task, so duplicates within each
    Arrow batch are dropped before the shuffle to limit skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key_cols)).append_column(
                "row", [np.arange(len(batch))]
            )
            first_indices = indexed_keys.group_by(
                key_cols, use_threads=False
            ).aggregate([("row", "min")])
            yield batch.take(first_indices["row_min"].to_numpy())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        key_cols
    )


def start_upsert_stream(
    changes_df: DataFrame,
    table: VersionedTable,
    interval: str | None = None,
    transform_batch: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> StreamingQuery:
    """Start a query that applies `transform_batch` to each micro-batch, as a static DataFrame, and upserts the result.

    The batch ID is used as the table version, so a batch replayed after a restart overwrites its earlier
    attempt. Without a trigger `interval` such as '1 minute', the query stops after processing all available data.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(transform_batch(batch_df), version=batch_id)
        table.retire()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        changes_df.writeStream.outputMode("update")
        .foreachBatch(upsert_batch)
        .option("checkpointLocation", f"{table.path}/_stream")
        .trigger(**trigger)
        .start()
    )


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails or the wait is interrupted, stop the others."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
