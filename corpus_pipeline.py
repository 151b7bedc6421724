"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the documents output by the previous stage, and the data directory. Every stage
except the last preserves the document schema.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.decontamination import find_contamination
from riskframe.llm.jaccard import drop_near_duplicates
from riskframe.llm.packing import pack_documents
from riskframe.llm.passages import remove_passages
from riskframe.llm.quality import fit_quality_model, grade_documents
from riskframe.llm.queries import (
    CLEAN,
    labels_to_ratings,
    read_table,
    resolve_tokenizer_path,
)
from riskframe.llm.staging import (
    BATCH_BYTES,
    BATCH_OPTION,
    eager_shuffle_cleanup,
    scratch_tables,
    limit_arrow_batch_size,
)
from riskframe.session import new_checkpoint_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_arrow_batch_limit(stage: Stage) -> Stage:
    """Decorate a stage to limit the session's Arrow batch size, unless a limit is already configured.

    By default a batch holds up to 64 MB of text, and each task keeps several copies of it off-heap.
    """

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if spark.conf.get(BATCH_OPTION, None) is None:
            spark.conf.set(BATCH_OPTION, BATCH_BYTES)
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_arrow_batch_limit
def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely junk or toxic than clean, using a model trained on the `labels` table."""
    model = fit_quality_model(
        docs, labels_to_ratings(read_table(spark, sf_dir, "labels"))
    )
    return (
        grade_documents(_nest_document(docs), model, CLEAN)
        .where("keep")
        .select("document.*")
    )


@_with_arrow_batch_limit
def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id per near-duplicate cluster (Jaccard threshold 0.8, five-word shingles)."""
    return drop_near_duplicates(docs)


@_with_arrow_batch_limit
def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in an earlier document, and drop documents that become empty as a result."""
    deduped_df = remove_passages(_nest_document(docs))
    n_chars = F.when(F.col("n_removed_words") > 0, F.length("text")).otherwise(
        F.col("document.n_chars")
    )
    updated_cols = {"text": F.col("text"), "n_chars": n_chars}
    row = F.struct(
        *(
            updated_cols.get(name, F.col("document")[name]).alias(name)
            for name in docs.columns
        )
    )
    # Inline an optional single-row array: with a filter, Spark would run the alignment twice per document.
    return deduped_df.select(
        F.inline(
            F.when(
                F.expr("n_removed_words = 0 OR n_removed_words < n_words"), F.array(row)
            )
        )
    )


@_with_arrow_batch_limit
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    contamination_df = find_contamination(
        _nest_document(docs), read_table(spark, sf_dir, "benchmark")
    )
    return contamination_df.where("NOT contaminated").select("document.*")


@_with_arrow_batch_limit
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each document chunk with its token ids and position."""
    return pack_documents(docs, resolve_tokenizer_path())


def _nest_document(docs: DataFrame) -> DataFrame:
    """Select id and text, and nest the full row in a `document` struct so operators cannot overwrite its columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each result to shared storage.

    The session configuration is left unchanged.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_checkpoint_path(spark, name)
        with scratch_tables(spark), limit_arrow_batch_size(spark):
            result_df = stage(spark, docs, sf_dir)
            with eager_shuffle_cleanup(spark):
                result_df.write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
