"""Spark session setup, checkpointing helpers, and size guards for collects and broadcasts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_BROADCAST_ROWS = 200_000
# ID-only rows are small enough for a higher broadcast limit: this many use about 100 MB.
MAX_BROADCAST_IDS = 2_000_000

_STARTUP_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression triples the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # On wide application rows, whole-stage codegen emits a method too large to JIT-compile, so the JVM
    # interprets it about 4x slower. Above these two limits, Spark generates smaller methods instead.
    "spark.sql.codegen.maxFields": "50",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming queries keep state per applicant or event. Use RocksDB so it is bounded by disk rather than heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended config. Jobs also run on any other session."""
    builder = SparkSession.builder.appName("riskframe").config(
        map={**_STARTUP_OPTIONS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach: `spark.checkpoint.dir`.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="riskframe-")
    if not current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_checkpoint_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/riskframe-{label}-{uuid.uuid4().hex}"


def snapshot(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to avoid recomputation on reuse or executor loss."""
    get_checkpoint_dir(frame.sparkSession)
    checkpointed_df = frame.checkpoint()
    # coalesce(1) tells the planner there is a single partition, so later sorts and aggregations skip the shuffle.
    return (
        checkpointed_df.coalesce(1)
        if get_num_partitions(checkpointed_df) == 1
        else checkpointed_df
    )


def columnar_snapshot(frame: DataFrame, label: str) -> DataFrame:
    """Materialize `frame` like `snapshot`, but as Parquet so later scans benefit from column pruning."""
    path = new_checkpoint_path(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def get_num_partitions(materialized_df: DataFrame) -> int:
    return materialized_df.rdd.getNumPartitions()


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows via Arrow, so reading it requires no Python workers."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(1)


def collect_bounded(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect `frame` to the driver, raising ValueError if it has more than `limit` rows."""
    rows = frame.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit:,} {description}")
    return rows


def broadcast_if_small(
    materialized_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Count a narrow, materialized DataFrame and add a broadcast hint, or leave it to a shuffle join if too large."""
    return (
        F.broadcast(materialized_df)
        if materialized_df.count() <= max_rows
        else materialized_df
    )


def prefilter_by_keys(df: DataFrame, materialized_keys_df: DataFrame) -> DataFrame:
    """Filter `df` with a broadcast semi join, or return it unchanged if there are too many keys to broadcast.

    This is only an optimization ahead of an aggregation. Joining the aggregated result instead avoids key skew.
    """
    if materialized_keys_df.count() > MAX_BROADCAST_IDS:
        return df
    return df.join(
        F.broadcast(materialized_keys_df), materialized_keys_df.columns, "left_semi"
    )


def run_in_parallel(
    spark: SparkSession, *actions: Callable[[], Any], max_workers: int | None = None
) -> list[Any]:
    """Run independent Spark actions concurrently, up to `max_workers` if set, and return their results in order."""
    with ThreadPoolExecutor(max_workers=max_workers or max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
