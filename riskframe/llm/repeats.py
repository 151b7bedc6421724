"""Exact substring deduplication using suffix arrays of bounded size.

A suffix array of the whole corpus would not fit in memory, so the corpus is partitioned by content. Each window (a
substring of the minimum length) has an anchor: its minimizer, the substring with the smallest hash. Consecutive
windows that share an anchor form a chunk. Identical windows have identical anchors, so duplicates can be found by
sorting the suffixes of each anchor's chunks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.batches import (
    TextBuffer,
    run_start_mask,
    counts_to_offsets,
    offsets_to_row_indices,
    to_binary_array,
    make_text_udf,
    concat_ranges,
    to_text_buffer,
    split_text_batches,
    rebatch_by_key,
)
from riskframe.llm.spans import merge_spans, remove_spans
from riskframe.llm.staging import wrap_with_doc_key, stored, unwrap_with_result
from riskframe.llm.suffix_sorting import build_suffix_array
from riskframe.llm.words import (
    GOLDEN_RATIO_64,
    mix64,
    sliding_uint64_view,
    sliding_window_argmin,
)

_SYMBOL_BYTES = 8
_WINDOWS_PER_BATCH = 1 << 14
_SPAN_SCHEMA = "doc long, start int, length int"
_RESULT_SCHEMA = "kept binary, removed_spans array<struct<start: long, end: long>>"


def remove_repeats(
    docs: DataFrame, min_bytes: int = 100, max_bucket_size: int = 32_768
) -> DataFrame:
    """Remove from `docs` (doc_id, text) every byte covered by a substring of `min_bytes` that also occurs earlier.

    An earlier occurrence starts in a document with a smaller id, or at a lower offset in the same document. Matches
    are computed on the original input and never cross document boundaries. Adds `removed_spans`, the maximal removed
    spans as UTF-8 byte offsets, and `kept`, the remaining bytes, which may begin or end mid-character.

    Only hashes are shuffled for chunks with a unique anchor, and identical chunks are deduplicated before any text is
    shuffled, so the cost of sorting a passage does not depend on its number of copies. An anchor with more than
    `max_bucket_size` distinct chunks is too large for one task; its windows are grouped individually instead, which
    is also exact.

    Null text is treated as empty. Each row is a separate document: a duplicate row counts as a copy, and rows with a
    null id sort last. Existing `removed_spans` and `kept` columns are overwritten; all others are preserved.
    """
    if min_bytes < 2 * _SYMBOL_BYTES:
        raise ValueError(f"min_bytes must be at least {2 * _SYMBOL_BYTES}")
    keyed_docs = wrap_with_doc_key(docs)
    texts = keyed_docs.select("doc", "text")
    anchors = texts.select("text").mapInArrow(
        partial(_emit_anchors, min_bytes), "anchor long"
    )
    shared_anchors = stored(
        anchors.groupBy("anchor").count().where("count > 1").select("anchor"), "anchors"
    )
    chunks = texts.mapInArrow(
        partial(_emit_chunks, min_bytes),
        f"{_SPAN_SCHEMA}, phase byte, anchor long, digest long",
    )
    candidates = stored(chunks.join(shared_anchors, "anchor", "semi"), "pieces")
    distinct_chunks, duplicate_chunks = _split_duplicate_spans(
        candidates, "anchor", "digest"
    )

    bucket_sizes = stored(
        distinct_chunks.groupBy("anchor").count().where("count > 1"), "buckets"
    )
    variants = stored(
        _attach_chunk_bytes(distinct_chunks.join(bucket_sizes, "anchor"), texts),
        "variants",
    )
    is_small = F.col("count") <= max_bucket_size
    bucketed = (
        variants.where(is_small)
        .drop("count")
        .repartition("anchor")
        .sortWithinPartitions("anchor", "doc", "start")
    )
    small_bucket_repeats = bucketed.mapInArrow(
        partial(_find_repeats_in_buckets, min_bytes), _SPAN_SCHEMA
    )
    _, large_bucket_repeats = _split_duplicate_spans(
        _windows(variants.where(~is_small), min_bytes), "digest"
    )

    spans = duplicate_chunks.union(small_bucket_repeats).union(large_bucket_repeats)
    spans_by_doc = stored(
        spans.groupBy("doc").agg(
            F.collect_list(F.struct("start", "length")).alias("spans")
        ),
        "spans",
    )
    deduplicated = keyed_docs.join(spans_by_doc, "doc", "left").withColumn(
        "result",
        make_text_udf(_remove_spans_from_batch, _RESULT_SCHEMA)("text", "spans"),
    )
    return unwrap_with_result(deduplicated, "result")


def _split_duplicate_spans(
    spans: DataFrame, *key_cols: str
) -> tuple[DataFrame, DataFrame]:
    """Split `spans` into the first occurrence of each key and the remaining duplicates."""
    first_span = F.min(
        F.struct(*(name for name in spans.columns if name not in key_cols))
    ).alias("first")
    first_spans = stored(spans.groupBy(*key_cols).agg(first_span), "firsts")
    duplicates = spans.join(first_spans, list(key_cols)).where(
        "doc != first.doc OR start != first.start"
    )
    return first_spans.select("first.*", *key_cols), duplicates.select(
        "doc", "start", "length"
    )


def _windows(chunks: DataFrame, length: int) -> DataFrame:
    windows = chunks.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.length("bytes") - length))
    )
    digest = F.unhex(F.md5(F.substring("bytes", F.col("shift") + 1, length)))
    return windows.withColumns(
        {"start": F.expr("start + shift"), "length": F.lit(length), "digest": digest}
    ).select("doc", "start", "length", "digest")


def _attach_chunk_bytes(chunks: DataFrame, texts: DataFrame) -> DataFrame:
    def extract_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            data, offsets = to_text_buffer(batch["text"])
            chunk_batch = pa.RecordBatch.from_struct_array(batch["pieces"].flatten())
            starts = (
                offsets[offsets_to_row_indices(batch["pieces"].offsets.to_numpy())]
                + chunk_batch["start"].to_numpy()
            )
            lengths = chunk_batch["length"].to_numpy()
            yield chunk_batch.append_column(
                "bytes",
                to_binary_array(
                    data[concat_ranges(starts, lengths)], counts_to_offsets(lengths)
                ),
            )

    chunk_struct = F.struct("doc", "start", "length", "phase", "anchor", "count")
    texts_with_chunks = texts.join(
        chunks.groupBy("doc").agg(F.collect_list(chunk_struct).alias("pieces")), "doc"
    )
    return texts_with_chunks.mapInArrow(
        extract_bytes,
        f"{_SPAN_SCHEMA}, phase byte, anchor long, count long, bytes binary",
    )


def _emit_anchors(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        yield pa.record_batch(
            {"anchor": _split_into_chunks(to_text_buffer(batch["text"]), length)[-1]}
        )


def _emit_chunks(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        texts = to_text_buffer(batch["text"])
        rows, starts, ends, anchor_starts, anchors = _split_into_chunks(texts, length)
        data = texts.data.tobytes()
        digests = [
            xxhash.xxh3_64_intdigest(data[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        digests = np.array(digests, np.uint64).view(np.int64)
        keep = _non_redundant_chunk_mask(rows, anchors, digests)
        rows, starts, anchor_starts, ends = (
            rows[keep],
            starts[keep],
            anchor_starts[keep],
            ends[np.roll(keep, -1)],
        )
        yield pa.record_batch(
            {
                "doc": batch["doc"].take(rows),
                "start": (starts - texts.offsets[rows]).astype(np.int32),
                "length": (ends - starts).astype(np.int32),
                "phase": ((anchor_starts - starts) % _SYMBOL_BYTES).astype(np.int8),
                "anchor": anchors[keep],
                "digest": digests[keep],
            }
        )


def _non_redundant_chunk_mask(
    rows: np.ndarray, anchors: np.ndarray, digests: np.ndarray
) -> np.ndarray:
    """Return a mask of the chunks to keep, collapsing each run of within-document duplicates into its first chunk.

    The whole run is removed anyway, so one chunk can cover it. Otherwise periodic text would skew a single key with
    one chunk per period.
    """
    order = np.argsort(digests, kind="stable")
    is_duplicate = np.empty(len(rows), bool)
    is_duplicate[order] = ~run_start_mask(digests[order], anchors[order], rows[order])
    return ~is_duplicate | run_start_mask(is_duplicate)


def _split_into_chunks(texts: TextBuffer, length: int) -> tuple[np.ndarray, ...]:
    """Return the row index, start, end, anchor start and anchor hash of each chunk."""
    n_windows = max(len(texts.data) - length + 1, 0)
    anchor_runs = [np.zeros((3, 0), np.int64)]
    for batch_start in range(0, n_windows, _WINDOWS_PER_BATCH):
        hashes = mix64(
            sliding_uint64_view(
                texts.data[
                    batch_start : batch_start + _WINDOWS_PER_BATCH + length - 1
                ].tobytes()
            )[:-7].copy()
        )
        width = 8
        while 4 * width <= length:
            hashes = (
                hashes[:-width] * (GOLDEN_RATIO_64 + np.uint64(width)) + hashes[width:]
            )
            width = 2 * width
        argmins = sliding_window_argmin(hashes, length - width + 1)
        run_starts = np.flatnonzero(run_start_mask(argmins))
        anchor_runs.append(
            np.stack(
                [
                    batch_start + run_starts,
                    batch_start + argmins[run_starts],
                    hashes[argmins[run_starts]].view(np.int64),
                ]
            )
        )
    anchor_runs = np.concatenate(anchor_runs, axis=1)
    starts, anchor_starts, anchors = anchor_runs[:, run_start_mask(anchor_runs[1])]

    bounds = np.sort(
        np.concatenate([starts, texts.offsets, texts.offsets - length + 1]).clip(
            0, n_windows
        )
    )
    bounds = bounds[run_start_mask(bounds)]
    rows = np.searchsorted(texts.offsets, bounds[:-1], side="right") - 1
    valid = np.flatnonzero(bounds[:-1] + length <= texts.offsets[rows + 1])
    run_indices = np.searchsorted(starts, bounds[valid], side="right") - 1
    return (
        rows[valid],
        bounds[valid],
        bounds[valid + 1] + length - 1,
        anchor_starts[run_indices],
        anchors[run_indices],
    )


def _find_repeats_in_buckets(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for bucket in rebatch_by_key(batches, "anchor"):
        chunks = to_text_buffer(bucket["bytes"].combine_chunks())
        window_starts = _find_repeated_windows(
            chunks, bucket["phase"].to_numpy(), length
        )
        run_starts = np.flatnonzero(
            run_start_mask(window_starts - np.arange(len(window_starts)))
        )
        rows = (
            np.searchsorted(chunks.offsets, window_starts[run_starts], side="right") - 1
        )
        starts = (
            bucket["start"].to_numpy()[rows]
            + window_starts[run_starts]
            - chunks.offsets[rows]
        )
        lengths = np.diff(run_starts, append=len(window_starts)) + length - 1
        doc_keys = bucket["doc"].to_numpy()[rows]
        yield pa.record_batch(
            {
                "doc": doc_keys,
                "start": starts.astype(np.int32),
                "length": lengths.astype(np.int32),
            }
        )


def _find_repeated_windows(
    chunks: TextBuffer, phases: np.ndarray, length: int
) -> np.ndarray:
    """Return the sorted start offsets of windows that duplicate an earlier window.

    Suffixes are sorted over 8-byte symbols aligned to each chunk's anchor, so identical windows split into the same
    symbols. When adjacent suffix array entries match on a window's full symbols, only the two ends of the window
    still need to be compared.
    """
    symbol_counts = (np.diff(chunks.offsets) - phases) // _SYMBOL_BYTES
    chunk_ids = offsets_to_row_indices(counts_to_offsets(symbol_counts))
    symbol_indices = concat_ranges(np.zeros_like(symbol_counts), symbol_counts)
    symbol_offsets = (
        chunks.offsets[chunk_ids] + phases[chunk_ids] + _SYMBOL_BYTES * symbol_indices
    )
    uint64_view = sliding_uint64_view(chunks.data.tobytes())
    symbols = uint64_view[symbol_offsets]
    n_full_symbols = (length + 1) // _SYMBOL_BYTES - 1

    order = build_suffix_array(symbols)
    order = order[(symbol_indices + n_full_symbols <= symbol_counts[chunk_ids])[order]]
    interval_ids = np.cumsum(
        run_start_mask(*(symbols[order + step] for step in range(n_full_symbols)))
    )
    is_shared = np.bincount(interval_ids)[interval_ids] > 1
    min_starts = chunks.offsets[chunk_ids[order]]
    max_starts = chunks.offsets[chunk_ids[order] + 1] - length

    repeated_starts = []
    for shift in range(_SYMBOL_BYTES):
        starts = symbol_offsets[order] - shift
        is_candidate = is_shared & (min_starts <= starts) & (starts <= max_starts)
        starts = starts[is_candidate]
        keys = (
            interval_ids[is_candidate],
            uint64_view[starts],
            uint64_view[starts + length - 16],
            uint64_view[starts + length - 8],
        )
        key_order = np.lexsort((starts, *keys))
        repeated_starts.append(
            starts[key_order][~run_start_mask(*(key[key_order] for key in keys))]
        )
    return np.sort(np.concatenate(repeated_starts))


def _remove_spans_from_batch(texts: pa.Array, spans: pa.Array) -> list[tuple]:
    starts, lengths = (column.to_numpy() for column in spans.flatten().flatten())
    ends = starts + lengths
    offsets = counts_to_offsets(spans.value_lengths().fill_null(0).to_numpy())
    merged_spans = [
        merge_spans(starts[lo:hi], ends[lo:hi]) for lo, hi in zip(offsets, offsets[1:])
    ]
    return [
        (remove_spans(data or b"", doc_spans), doc_spans)
        for data, doc_spans in zip(texts.cast(pa.binary()).to_pylist(), merged_spans)
    ]
