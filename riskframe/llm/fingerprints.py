"""FracMinHash document fingerprints: all shingle hashes in a fixed fraction of the hash range (Irber et al., 2022).

Unlike a fixed-size sketch, this one grows with the document and samples all documents at the same rate. A
paragraph's sketch is therefore a subset of the sketch of any document containing it, and the union of two sketches
is the sketch of both texts. Sketches are sorted arrays and are comparable if built with the same parameters.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.batches import make_text_udf
from riskframe.llm.words import shingles, split_words

DEFAULT_SAMPLE_FRACTION = 1 / 8


def compute_sketch(
    text: Column, fraction: float = DEFAULT_SAMPLE_FRACTION, shingle_words: int = 5
) -> Column:
    """Return the full text's distinct 63-bit shingle hashes that fall in the lowest `fraction` of the hash range.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text shorter than `shingle_words` forms a
    single shingle. Null or blank text has an empty sketch, as may text with fewer than about 1 / `fraction` shingles.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must lie in (0, 1]")
    threshold = np.uint64(fraction * 2**63)

    def sketch_batch(texts: pa.Array) -> pa.Array:
        hashes = shingles(split_words(texts), shingle_words)
        hashes = hashes._replace(values=hashes.values >> np.uint64(1))
        sampled = hashes.where(hashes.values < threshold).distinct()
        return pa.ListArray.from_arrays(
            sampled.offsets.astype(np.int32), sampled.values.view(np.int64)
        )

    return make_text_udf(sketch_batch, "array<long>")(text.cast("string"))


def fingerprint_documents(
    docs: DataFrame, fraction: float = DEFAULT_SAMPLE_FRACTION, shingle_words: int = 5
) -> DataFrame:
    """Add or replace the `sketch` column using `compute_sketch`. All rows and other columns are preserved."""
    return docs.withColumn(
        "sketch", compute_sketch(F.col("text"), fraction, shingle_words)
    )


def merge_sketches(left: Column, right: Column) -> Column:
    """Return the sketch of the union of two texts' shingles."""
    return F.sort_array(F.array_union(left, right))


def thinned(sketch: Column, fraction: float) -> Column:
    """Downsample a sketch to a smaller `fraction`."""
    return F.filter(sketch, lambda value: value <= int(fraction * 2**63) - 1)


def estimate_shingle_count(
    sketch: Column, fraction: float = DEFAULT_SAMPLE_FRACTION
) -> Column:
    return F.size(sketch) / fraction


def estimate_containment(part: Column, whole: Column) -> Column:
    """Estimate the fraction of shingles in `part` that also occur in `whole`; null if `part` is empty."""
    return F.try_divide(F.size(F.array_intersect(part, whole)), F.size(part))


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts. Identical sketches, including empty ones, score 1."""
    return F.coalesce(
        F.try_divide(F.size(left) + F.size(right), F.size(F.array_union(left, right)))
        - 1,
        F.lit(1.0),
    )


def sketch_to_string(sketch: Column) -> Column:
    """Format a sketch as space-separated decimal hashes."""
    return F.array_join(sketch.cast("array<string>"), " ")


def merge_sketches_by_group(fingerprinted: DataFrame, by: str) -> DataFrame:
    """Merge sketches per group (e.g. source) into (group, hash) rows, as a merged sketch may not fit in one row."""
    return fingerprinted.select(
        F.col(by).alias("group"), F.explode("sketch").alias("hash")
    ).distinct()
