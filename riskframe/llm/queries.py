"""Queries that run the operators on the tables in a data directory, using production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.decontamination import find_contamination
from riskframe.llm.jaccard import JaccardJoin, find_near_duplicate_groups
from riskframe.llm.language import fit_language_model, identify_language
from riskframe.llm.packing import pack_documents
from riskframe.llm.passages import remove_passages
from riskframe.llm.quality import fit_quality_model, grade_documents
from riskframe.llm.repeats import remove_repeats
from riskframe.llm.staging import stored
from riskframe.llm.warc import PAGE_ID_FIELD, assemble_captures, read_warc, write_warc
from riskframe.session import new_checkpoint_path

TOKENIZER_FILE = "byte_bpe_50k.json"
JUNK, TOXIC, CLEAN = range(3)

# DuckDB reference implementation of `near_duplicate_components`, not designed to scale. Tests compare the two.
NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i : i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sized AS (
    FROM shingles JOIN sizes USING (doc_id)
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY 1, 2 HAVING 100 * count(*) >= 90 * (any_value(a.n_shingles + b.n_shingles) - count(*))
), reached AS (
    SELECT doc_id, doc_id AS root FROM documents
    UNION SELECT other, root FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, n_shingles, min(root) AS component_id FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the production tokenizer file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def labels_to_ratings(labels: DataFrame) -> DataFrame:
    """Map the `quality` and `toxic` flags to an ordinal grade: junk < well written but toxic < clean, else null."""
    high_quality_grade = F.when(F.col("toxic") == 1, TOXIC).when(
        F.col("toxic") == 0, CLEAN
    )
    grade = F.when(F.col("quality") == 0, JUNK).when(
        F.col("quality") == 1, high_quality_grade
    )
    return labels.select("doc_id", grade.alias("grade"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path(tokenizer_dir)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled documents, then predict each document's expected grade and probability of being clean."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(
        docs, labels_to_ratings(read_table(spark, data_dir, "labels"))
    )
    return grade_documents(docs, model, CLEAN).select(
        "doc_id", "expected_grade", "tail_probability", "keep"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training to measure accuracy."""
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    ).eqNullSafe(2)
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    model = fit_language_model(docs.where(~F.col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, and list the matching items and their positions."""
    flagged = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged.select(
        "doc_id", "contaminated", F.size("matches").alias("n_matches"), "matches"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Round-trip the pages through WARC files and return each capture's payload details and revisit target."""
    archive_dir = archive_dir or new_checkpoint_path(spark, "archives")
    write_warc(read_table(spark, data_dir, "pages"), archive_dir)
    metadata_fields = F.get("metadata", 0)["payload"].cast("string")
    captures = assemble_captures(read_warc(spark, archive_dir)).select(
        "capture_id",
        F.regexp_extract(metadata_fields, rf"{PAGE_ID_FIELD}: (-?\d+)", 1)
        .try_cast("long")
        .alias("page_id"),
        "response.payload_bytes",
        "response.payload_digest",
        F.col("response.warc_type").alias("record_type"),
        F.col("response.refers_to").alias("original"),
    )
    captures = stored(captures, "captures")
    revisits = captures.join(
        captures.selectExpr("capture_id AS original", "page_id AS refers_to"),
        "original",
    )
    pages = captures.where("original IS NULL").unionByName(
        revisits, allowMissingColumns=True
    )
    return pages.drop("capture_id", "original")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that are exact or near duplicates of text in an earlier document."""
    deduplicated = remove_passages(read_table(spark, data_dir, "documents"))
    n_passages = F.size("passages").alias("n_passages")
    return deduplicated.select(
        "doc_id", "n_words", "n_removed_words", n_passages, "passages", "text"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 100 or more bytes and return per-document removal counts and a digest of the kept bytes."""
    n_removed = F.expr(
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start)"
    )
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        (F.length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with Jaccard similarity >= 0.9 on 3-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        JaccardJoin(similarity=0.9, shingle_words=3),
    )
