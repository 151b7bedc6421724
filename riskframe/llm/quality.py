"""A quality classifier: ordinal regression of graded ratings on hashed text features."""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.batches import (
    run_start_mask,
    offsets_to_row_indices,
    make_text_udf,
    to_struct_array,
    split_text_batches,
    expand_struct,
)
from riskframe.llm.ordinal import SparseMatrix, fit_cumulative_link, tail_probabilities
from riskframe.llm.staging import stored
from riskframe.llm.words import (
    HashBatch,
    WordBatch,
    mix64,
    split_normalised_words,
    hash_prefixes,
    shingles,
    split_words,
)

# Character classes for word shape features. Any other byte, such as a symbol, is in class 0.
_CHAR_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:'\"()-",
    b"!?",
)
_BYTE_TO_CHAR_CLASS = sum(
    class_id * np.isin(np.arange(256), list(members))
    for class_id, members in enumerate(_CHAR_CLASSES, 1)
)
_WORD_SHAPE_DIMS = (len(_CHAR_CLASSES) + 1, len(_CHAR_CLASSES) + 1, 2)
_NUM_WORD_SHAPES = int(np.prod(_WORD_SHAPE_DIMS))
_PREFIX_LENGTHS = range(3, 9)
_HALF_SATURATION_FREQUENCY = 0.005
_MIN_DOC_FREQUENCY = 3
_MAX_SELECTION_CUTPOINTS = 10
_PREFILTER_SHIFT = np.uint64(46)


class QualityModel(NamedTuple):
    """Sorted feature hashes with their weights, the ascending `grades`, and the thresholds between adjacent grades."""

    features: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    sample_size: int = 10_000,
    max_features: int = 4096,
    penalty: float = 0.03,
) -> QualityModel:
    """Fit a model that predicts the numeric `grade` of `ratings` (doc_id, grade; higher is better) from `docs` texts.

    The fit uses a bounded sample: at most `sample_size` rated documents, chosen by the hash of the id. Spark selects
    the `max_features` features that correlate most with exceeding a grade, and only those are collected to the driver.
    Each is scaled by its correlation, so the L1 `penalty` shrinks weak features the most (adaptive lasso; Zou, 2006).

    Ratings with a null id, a null grade or no matching document are ignored. Duplicate ids are resolved to the minimum
    grade and the lexicographically greatest text. If there are no ratings, the model has no grades.
    """
    valid_ratings = (
        ratings.selectExpr("doc_id", "double(grade)")
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    grades = valid_ratings.groupBy("doc_id").agg(F.min("grade").alias("grade"))
    sampled_grades = grades.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_size)
    texts = docs.select("doc_id", F.col("text").cast("string")).join(
        F.broadcast(sampled_grades), "doc_id"
    )
    sample = texts.groupBy(F.col("doc_id").cast("long").alias("doc_id"), "grade").agg(
        F.max("text").alias("text")
    )
    sample = stored(sample, "rated")

    labels = sample.select("doc_id", "grade").toArrow().sort_by("doc_id")
    levels, ranks = np.unique(labels["grade"].to_numpy(), return_inverse=True)
    if len(levels) < 2:
        return QualityModel(np.zeros(0, np.uint64), np.zeros(0), levels, np.zeros(0))
    features_df = sample.mapInArrow(
        _cells, "doc_id long, grade double, feature long, value double"
    )
    features, scales = _select_features(
        features_df, labels["grade"].to_numpy(), max_features
    )
    inputs = _collect_feature_matrix(features_df, labels["doc_id"].to_numpy(), features)
    inputs = inputs._replace(values=inputs.values * scales[inputs.columns])
    weights, thresholds = fit_cumulative_link(inputs, ranks, penalty)
    return QualityModel(features, weights * scales, levels, thresholds)


def grade_documents(
    docs: DataFrame, model: QualityModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Add `expected_grade`, `tail_probability` (of at least `min_grade`) and `keep` (if it reaches `min_probability`).

    Each row is scored independently on its full text, without a shuffle; a null text is treated as empty. A model
    without grades gives null scores and keeps every row. Existing columns with the three output names are overwritten;
    all others are preserved.
    """
    # Most of a text's features are not in the model. Prefiltering on the high hash bits avoids searching for them.
    prefilter = np.zeros(1 << (64 - int(_PREFILTER_SHIFT)), bool)
    prefilter[model.features >> _PREFILTER_SHIFT] = True

    def grade_batch(texts: pa.Array) -> pa.Array | list:
        if not len(model.grades):
            return [(None, None, True)] * len(texts)
        rows, features, values = _extract_features(texts)
        candidates = np.flatnonzero(prefilter[features >> _PREFILTER_SHIFT])
        columns = (
            np.searchsorted(model.features, features[candidates], side="right") - 1
        )
        terms = np.where(
            model.features[columns] == features[candidates],
            values[candidates] * model.weights[columns],
            0,
        )
        tail_probs = tail_probabilities(
            np.bincount(rows[candidates], terms, len(texts)), model.thresholds
        )
        grade_probs = -np.diff(tail_probs, prepend=1, append=0)
        pass_prob = np.minimum(grade_probs[:, model.grades >= min_grade].sum(axis=1), 1)
        return to_struct_array(
            expected_grade=grade_probs @ model.grades,
            tail_probability=pass_prob,
            keep=pass_prob >= min_probability,
        )

    grade_udf = make_text_udf(
        grade_batch, "expected_grade double, tail_probability double, keep boolean"
    )
    return expand_struct(docs, grade_udf(F.col("text").cast("string")))


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        rows, features, values = _extract_features(batch["text"])
        ids = batch["doc_id"].take(rows)
        grades = batch["grade"].take(rows)
        yield pa.record_batch(
            {
                "doc_id": ids,
                "grade": grades,
                "feature": features.view(np.int64),
                "value": values,
            }
        )


def _select_features(
    features_df: DataFrame, grades: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the top `limit` features, and their scores.

    A feature's score is its highest absolute correlation with the split between two adjacent grade ranges.
    """

    def abs_correlation(low: float, cutpoint: float, high: float) -> Column:
        is_higher = grades[(low < grades) & (grades <= high)] > cutpoint
        value = F.when(
            (low < F.col("grade")) & (F.col("grade") <= high), F.col("value")
        )
        covariance = F.sum(
            value * ((F.col("grade") > cutpoint).cast("int") - float(is_higher.mean()))
        ) / len(is_higher)
        variance = F.sum(value * value) / len(is_higher) - F.pow(
            F.sum(value) / len(is_higher), 2
        )
        return F.abs(covariance) / F.sqrt(variance + 1e-9) / float(is_higher.std())

    cutpoints = np.unique(grades)[:-1].tolist()
    cutpoints = [
        -np.inf,
        *cutpoints[:: -(-len(cutpoints) // _MAX_SELECTION_CUTPOINTS)],
        np.inf,
    ]
    strength = F.round(
        F.array_max(
            F.array(*map(abs_correlation, cutpoints, cutpoints[1:], cutpoints[2:]))
        ),
        9,
    )
    feature_stats = features_df.groupBy("feature").agg(
        strength.alias("strength"), F.count("*").alias("documents")
    )
    top_features = (
        feature_stats.where(F.col("documents") >= _MIN_DOC_FREQUENCY)
        .orderBy(F.desc("strength"), "feature")
        .limit(limit)
    )
    table = top_features.toArrow()
    features = table["feature"].to_numpy().view(np.uint64)
    order = np.argsort(features)
    return features[order], table["strength"].to_numpy()[order]


def _collect_feature_matrix(
    features_df: DataFrame, doc_ids: np.ndarray, features: np.ndarray
) -> SparseMatrix:
    """Collect the selected features as a sparse matrix, transferring 12 bytes per entry, in deterministic order."""
    for join_key, key_values, index_col in (
        "feature",
        features.view(np.int64),
        "column",
    ), ("doc_id", doc_ids, "row"):
        index_table = pa.table(
            {
                join_key: key_values,
                index_col: np.arange(len(key_values), dtype=np.int32),
            }
        )
        features_df = features_df.join(
            F.broadcast(features_df.sparkSession.createDataFrame(index_table)), join_key
        )
    collected = features_df.selectExpr("row", "column", "float(value)").toArrow()
    rows, columns, values = map(
        np.array, collected.sort_by([("row", "ascending"), ("column", "ascending")])
    )
    del collected
    pa.default_memory_pool().release_unused()
    return SparseMatrix(
        rows.astype(np.intp),
        columns.astype(np.intp),
        values,
        (len(doc_ids), len(features)),
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the row index, hash and value of every word, word prefix and style feature.

    Prefixes generalise to unseen word forms. The style features come from `_extract_style_features`.
    """
    words = split_normalised_words(texts)
    style = _extract_style_features(split_words(texts))
    term_batches = [
        HashBatch(words.hashes, words.offsets),
        *(hash_prefixes(words, length) for length in _PREFIX_LENGTHS),
    ]
    rows, style_columns = np.nonzero(style)
    feature_groups = [
        _saturated_term_frequencies(terms, np.diff(words.offsets))
        for terms in term_batches
    ]
    feature_groups.append(
        (rows, mix64(style_columns.astype(np.uint64)), style[rows, style_columns])
    )
    return tuple(map(np.concatenate, zip(*feature_groups)))


def _saturated_term_frequencies(
    terms: HashBatch, word_counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each term's relative frequency in its text, saturating towards 1. Values are independent of text length."""
    hashes, offsets = terms.ordered()
    rows = offsets_to_row_indices(offsets)
    run_starts = np.flatnonzero(run_start_mask(hashes, rows))
    frequencies = (
        np.diff(run_starts, append=len(hashes)) / word_counts[rows[run_starts]]
    )
    return (
        rows[run_starts],
        hashes[run_starts],
        frequencies / (frequencies + _HALF_SATURATION_FREQUENCY),
    )


def _extract_style_features(words: WordBatch) -> np.ndarray:
    """Return, per text, the frequency of each word shape, the fraction of repeated bigrams, and short-text indicators.

    A word shape is the character class of a word's first and last byte, and whether it repeats the previous word.
    """
    data = np.frombuffer(words.data, np.uint8)
    word_counts = np.diff(words.offsets)
    rows = offsets_to_row_indices(words.offsets)
    shape_indices = (
        _BYTE_TO_CHAR_CLASS[data[words.starts]],
        _BYTE_TO_CHAR_CLASS[data[words.ends - 1]],
        run_start_mask(words.hashes, rows),
    )
    shape_counts = np.bincount(
        rows * _NUM_WORD_SHAPES + np.ravel_multi_index(shape_indices, _WORD_SHAPE_DIMS),
        minlength=len(word_counts) * _NUM_WORD_SHAPES,
    )
    bigrams = shingles(words, 2)
    repeated_bigrams = np.diff(bigrams.offsets) - np.diff(bigrams.distinct().offsets)
    frequencies = (
        np.column_stack([shape_counts.reshape(-1, _NUM_WORD_SHAPES), repeated_bigrams])
        / np.maximum(word_counts, 1)[:, None]
    )
    return np.column_stack([frequencies, word_counts[:, None] < 2 ** np.arange(8)])
