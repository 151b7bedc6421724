"""Language identification using a byte-level bidirectional GRU."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm import gru
from riskframe.llm.batches import (
    counts_to_offsets,
    offsets_to_row_indices,
    make_text_udf,
    concat_ranges,
    to_struct_array,
    to_text_buffer,
    expand_struct,
)
from riskframe.session import collect_bounded, create_local_dataframe

UNDETERMINED = "und"
WINDOW_BYTES = 64
MAX_LANGUAGES = 1000
_EXCERPT_CHARS = 512
_INFERENCE_BATCH_SIZE = 768
_TRAIN_BATCH_SIZE = 48
_LEARNING_RATE = 0.03


class LanguageModel(NamedTuple):
    languages: tuple[str, ...]
    network: gru.GRUParams


class _WindowBatch(NamedTuple):
    """A (position, window) byte matrix, a mask of its non-padding bytes, and each window's source text index."""

    data: np.ndarray
    filled: np.ndarray
    texts: np.ndarray


def fit_language_model(
    docs: DataFrame,
    docs_per_language: int = 1000,
    units: int = 16,
    steps: int = 250,
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier on the `text` and `lang` columns of `docs`.

    Training uses a bounded, hash-based sample: 512-character excerpts from about `docs_per_language` distinct texts
    per language, and never more on average. Languages are weighted equally. Rows with a null language or no letters
    are ignored; if no rows remain, the model only predicts `und`.
    """
    rng = np.random.default_rng(seed)
    excerpts = _sample_training_excerpts(docs, docs_per_language, seed)
    if not excerpts:
        return LanguageModel((UNDETERMINED,), gru.init_network(1, units, rng))
    languages, labels = np.unique(
        [language for language, _ in excerpts], return_inverse=True
    )
    windows = _split_into_windows(pa.array([text for _, text in excerpts]))
    labels = labels[windows.texts]
    window_counts = np.bincount(labels)

    def generate_batches() -> Iterator[tuple[np.ndarray, ...]]:
        while True:
            batch_labels = rng.integers(len(languages), size=_TRAIN_BATCH_SIZE)
            window_idx = counts_to_offsets(window_counts)[batch_labels] + rng.integers(
                window_counts[batch_labels]
            )
            yield windows.data[:, window_idx], windows.filled[
                :, window_idx
            ], batch_labels

    network = gru.init_network(len(languages), units, rng)
    gru.train(network, generate_batches(), steps, _LEARNING_RATE)
    return LanguageModel(tuple(languages.tolist()), network)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, its `score`, and `lang_shares` in the order of `model.languages`.

    The full text is lowercased and split into 64-byte windows. A document's shares are the means of its per-byte
    language probabilities, so they reflect the proportions in multilingual text. Ties resolve to the first language.

    Text that is null or has no letters is labelled `und`, with a score and shares of 0. Each row is classified from
    its text alone, without a shuffle. Existing output columns are overwritten; all others are preserved.
    """

    def predict(texts: pa.Array) -> pa.Array:
        windows = _split_into_windows(texts)
        shares = np.zeros((len(texts), len(model.languages)))
        for start in range(0, len(windows.texts), _INFERENCE_BATCH_SIZE):
            batch = slice(start, start + _INFERENCE_BATCH_SIZE)
            probabilities = gru.predict_position_probabilities(
                model.network, windows.data[:, batch]
            )
            probabilities *= windows.filled[:, None, batch].astype(np.float32)
            np.add.at(shares, windows.texts[batch], probabilities.sum(axis=0).T)
        totals = shares.sum(axis=1, keepdims=True)
        np.divide(shares, totals, out=shares, where=totals > 0)
        predicted_idx = np.where(
            totals[:, 0] > 0, shares.argmax(axis=1), len(model.languages)
        )
        return to_struct_array(
            lang_pred=pa.array([*model.languages, UNDETERMINED]).take(predicted_idx),
            score=shares.max(axis=1),
            lang_shares=pa.FixedSizeListArray.from_arrays(
                shares.ravel(), len(model.languages)
            ),
        )

    predict_udf = make_text_udf(
        predict, "lang_pred string, score double, lang_shares array<double>"
    )
    return expand_struct(
        docs, predict_udf(F.when(_has_letter(), F.col("text").cast("string")))
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _sample_training_excerpts(
    docs: DataFrame, docs_per_language: int, seed: int
) -> list[tuple[str, str]]:
    """Return sorted (language, excerpt) pairs. Per-language sampling rates avoid shuffling a language into one task."""
    text_hash = F.xxhash64("text", F.lit(seed))
    start = (
        F.pmod(
            text_hash, F.greatest(F.length("text") - _EXCERPT_CHARS + 1, F.lit(1))
        ).cast("int")
        + 1
    )
    excerpts = docs.where(F.col("lang").isNotNull() & _has_letter()).select(
        F.col("lang").cast("string"),
        F.substring("text", start, _EXCERPT_CHARS).alias("text"),
        text_hash.alias("draw"),
    )
    counts = collect_bounded(
        excerpts.groupBy("lang").agg(F.count_distinct("draw")),
        MAX_LANGUAGES,
        "languages",
    )
    with_counts = excerpts.join(
        F.broadcast(
            create_local_dataframe(docs.sparkSession, counts, "lang string, texts long")
        ),
        "lang",
    )
    bucketed = with_counts.selectExpr(
        "lang", "text", "pmod(xxhash64(draw), texts) AS place"
    )
    sampled = bucketed.where(F.col("place") < docs_per_language)
    rows = (
        sampled.distinct()
        .orderBy("place", "lang", "text")
        .limit(len(counts) * docs_per_language)
        .collect()
    )
    return sorted((row.lang, row.text) for row in rows)


def _split_into_windows(texts: pa.Array) -> _WindowBatch:
    data, offsets = to_text_buffer(pc.utf8_lower(texts))
    window_counts = -(-np.diff(offsets) // WINDOW_BYTES)
    text_idx = offsets_to_row_indices(counts_to_offsets(window_counts))
    starts = (
        offsets[text_idx]
        + concat_ranges(np.zeros_like(window_counts), window_counts) * WINDOW_BYTES
    )
    mask = np.arange(WINDOW_BYTES)[:, None] < offsets[text_idx + 1] - starts
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(data, (0, WINDOW_BYTES)), WINDOW_BYTES
    )[starts]
    return _WindowBatch(np.where(mask, windows.T, gru.PADDING), mask, text_idx)
