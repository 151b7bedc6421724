"""Helpers for staging intermediate tables in shared storage and assigning unique document keys."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.session import new_checkpoint_path
from riskframe.sources.files import Files

BATCH_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "5m"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scratch_paths: ContextVar[list[str]] = ContextVar("scratch_paths")


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created in this context on exit. Write any results before leaving it.

    Tables created outside this context stay in shared storage, because a lazy DataFrame may read them at any time.
    """
    paths: list[str] = []
    token = _scratch_paths.set(paths)
    try:
        yield
    finally:
        _scratch_paths.reset(token)
        files = Files(spark)
        for path in paths:
            files.remove_own(path)


@contextmanager
def session_option(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config option. On exit, restore its previous value, or unset it if it had none."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark delete shuffle files as soon as a write finishes, instead of waiting for garbage collection."""
    return session_option(spark, _SHUFFLE_CLEANUP_CONF, "true")


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap the Arrow batch size unless it is already configured, since a task holds several copies of each batch."""
    return session_option(
        spark, BATCH_OPTION, spark.conf.get(BATCH_OPTION, BATCH_BYTES)
    )


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Materialize `frame` to Parquet and read it back. The files survive executor loss and allow column pruning."""
    spark = frame.sparkSession
    path = new_checkpoint_path(spark, label)
    _scratch_paths.get([]).append(path)
    with eager_shuffle_cleanup(spark):
        frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def broadcast_pickled_by_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast `value` via cloudpickle. Spark pickles classes by reference, but executors may not have them."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return cloudpickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def wrap_with_doc_key(docs: DataFrame) -> DataFrame:
    """Return `doc`, `doc_id`, `text` and `row`, a struct that nests the input columns to avoid name collisions.

    `doc` is a unique numeric key that preserves `doc_id` order. It equals `doc_id` unless any id is null or
    duplicated, in which case a surrogate key is generated, with null ids last and ties broken by text hash.
    """
    rows = docs.select(
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
        F.struct("*").alias("row"),
    )
    if rows.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").isEmpty():
        return rows.withColumn("doc", F.col("doc_id"))
    # Salt the sort key with the partition id so Spark can spread duplicates of one row across tasks.
    salted = rows.withColumn("doc", F.spark_partition_id())
    ordered = salted.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text"), "doc")
    return stored(
        ordered.withColumn("doc", F.monotonically_increasing_id()), "numbered"
    )


def unwrap_with_result(rows: DataFrame, result_col: str) -> DataFrame:
    """Flatten the `row` and `result_col` structs. Result fields replace same-named input columns or are appended."""
    columns = {}
    for struct_col in ("row", result_col):
        columns |= {
            name.lower(): F.col(struct_col)[name].alias(name)
            for name in rows.schema[struct_col].dataType.names
        }
    return rows.select(*columns.values())
