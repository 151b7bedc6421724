"""Benchmark decontamination: find documents that contain an exact or approximate copy of a test item.

Items are hashed with random walks (see `cgk`) and broadcast, so the corpus is scanned without a shuffle. Executors
hash item-length windows of each document the same way and verify hash collisions with exact edit distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.batches import (
    counts_to_offsets,
    offsets_to_row_indices,
    make_text_udf,
    concat_ranges,
    iter_runs,
)
from riskframe.llm.cgk import RandomWalks, generate_walks_for_recall
from riskframe.llm.edits import find_best_occurrence
from riskframe.llm.staging import broadcast_pickled_by_value
from riskframe.llm.words import (
    HashBatch,
    WordBatch,
    hash_ngrams,
    split_normalised_words,
)

MAX_WINDOW_WORDS = 64
_WINDOWS_PER_BATCH = 256
_MATCHES_SCHEMA = "array<struct<item_id: long, edits: int, item_words: int, start_word: long, end_word: long>>"


class _SegmentHashTable(NamedTuple):
    """Hash table for segments of one `length`: sorted `keys`, each with its item and word offset in that item.

    A copy within the allowed `edits` retains at least `min_grams` of a segment's n-grams of `gram_words` words
    (Ukkonen, 1992).
    """

    length: int
    edits: int
    gram_words: int
    min_grams: int
    walks: RandomWalks
    keys: np.ndarray
    items: np.ndarray
    places: np.ndarray


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    max_distance: float = 0.2,
    recall: float = 0.99,
    block_bytes: int = 4 << 20,
    seed: int = 0,
) -> DataFrame:
    """Add each document's `matches` against `benchmark` (item_id, text) and a `contaminated` flag.

    An item matches if some span of the text is within `max_distance` word edits per word of the item, ignoring
    case and ASCII punctuation. Each match contains `item_id`, `edits`, `item_words` and the closest span, from
    `start_word` up to `end_word`. There are no false positives, and exact copies are always found. Hashing is
    repeated enough times to find at least `recall` of the copies at the maximum distance. A benchmark larger than
    `block_bytes` is broadcast and searched in blocks of about that size.

    Null texts and texts without words never match, on either side. Items are deduplicated, and `item_id` may be null.
    Rows of `docs` are processed independently. Existing output columns are overwritten; all others are preserved.
    """
    if not (0 <= max_distance < 0.5 and 0 < recall < 1):
        raise ValueError("max_distance must lie in [0, 0.5) and recall in (0, 1)")
    items = (
        benchmark.selectExpr("bigint(item_id)", "string(text)")
        .dropna(subset="text")
        .distinct()
    )
    num_blocks = max(
        math.ceil(
            (items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0) / block_bytes
        ),
        1,
    )

    def search_block(block: int) -> Column:
        table = items.where(
            F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block
        ).toArrow()
        index = broadcast_pickled_by_value(
            docs.sparkSession,
            _BenchmarkIndex(table, Fraction(str(max_distance)), recall, seed),
        )
        return make_text_udf(lambda texts: index.value.matches(texts), _MATCHES_SCHEMA)(
            F.col("text").cast("string")
        )

    with_matches = docs.withColumn(
        "matches", F.sort_array(F.concat(*map(search_block, range(num_blocks))))
    )
    return with_matches.withColumn("contaminated", F.size("matches") > 0)


class _BenchmarkIndex:
    """Search index for one block of benchmark items.

    Items longer than 64 words are hashed as multiple segments. If a copy is within the distance threshold, at least
    one of its segments is too.
    """

    def __init__(
        self, items: pa.Table, max_distance: Fraction, recall: float, seed: int
    ) -> None:
        words = split_normalised_words(items["text"].combine_chunks())
        self._ids = items["item_id"].to_pylist()
        self._distance = max_distance
        self._items = HashBatch(words.hashes, words.offsets)
        # Bitmasks indexed by the low bits of an n-gram hash, with one bit per segment length containing that n-gram.
        self._lengths_of_gram = np.zeros(
            1 << min((64 * len(words.hashes) + 1).bit_length(), 23), np.uint64
        )

        item_lengths = np.diff(words.offsets)
        segment_counts = -(-item_lengths // MAX_WINDOW_WORDS)
        item_idx = offsets_to_row_indices(counts_to_offsets(segment_counts))
        segment_idx = concat_ranges(np.zeros_like(segment_counts), segment_counts)
        starts, ends = (
            item_lengths[item_idx] * (segment_idx + step) // segment_counts[item_idx]
            for step in (0, 1)
        )
        self._tables = [
            self._hash_segments(
                length,
                item_idx[ends - starts == length],
                starts[ends - starts == length],
                recall,
                seed,
            )
            for length in np.unique(ends - starts).tolist()
        ]

    def _hash_segments(
        self,
        length: int,
        item_idx: np.ndarray,
        starts: np.ndarray,
        recall: float,
        seed: int,
    ) -> _SegmentHashTable:
        segments = self._items.values[
            (self._items.offsets[item_idx] + starts)[:, None] + np.arange(length)
        ]
        max_edits = int(self._distance * length)
        ngram_size = min(length // (max_edits + 1), 3)
        for segment in segments:
            self._lengths_of_gram[self._slots(segment, ngram_size)] |= np.uint64(
                1 << (length - 1)
            )
        walks = generate_walks_for_recall(length, max_edits, recall, seed)
        keys = walks.keys(segments)
        order = np.argsort(keys, axis=None)[np.count_nonzero(keys == 0) :]
        rows = order // keys.shape[1]
        min_ngrams = length + 1 - ngram_size * (max_edits + 1)
        return _SegmentHashTable(
            length,
            max_edits,
            ngram_size,
            min_ngrams,
            walks,
            keys.ravel()[order],
            item_idx[rows],
            starts[rows],
        )

    def _slots(self, hashes: np.ndarray, ngram_size: int) -> np.ndarray:
        return hash_ngrams(hashes, ngram_size).view(np.int64) & (
            len(self._lengths_of_gram) - 1
        )

    def matches(self, texts: pa.Array) -> list[list[tuple]]:
        words = split_normalised_words(texts)
        row_matches = [[] for _ in range(len(texts))]
        candidates = [
            batch
            for table, starts in self._windows(words)
            for batch in _find_candidates(table, words, starts)
        ]
        if not candidates:
            return row_matches
        rows, item_idx, starts = np.unique(np.concatenate(candidates), axis=0).T
        for start, stop in iter_runs(rows, item_idx):
            text = words.hashes[
                words.offsets[rows[start]] : words.offsets[rows[start] + 1]
            ]
            row_matches[rows[start]] += self._verified(
                item_idx[start], text, starts[start:stop]
            )
        return row_matches

    def _windows(
        self, words: WordBatch
    ) -> Iterator[tuple[_SegmentHashTable, np.ndarray]]:
        """Yield each table with its window start positions, skipping windows with too few indexed n-grams to match."""
        for ngram_size in {table.gram_words for table in self._tables}:
            length_masks = self._lengths_of_gram[self._slots(words.hashes, ngram_size)]
            hit_positions = np.flatnonzero(length_masks)
            length_masks = length_masks[hit_positions]
            for table in (
                table for table in self._tables if table.gram_words == ngram_size
            ):
                hits = hit_positions[
                    length_masks & np.uint64(1 << (table.length - 1)) != 0
                ]
                min_starts = np.maximum(
                    hits[table.min_grams - 1 :]
                    - (table.length + table.edits - ngram_size),
                    0,
                )
                max_starts = hits[: len(min_starts)]
                min_starts[1:] = np.maximum(min_starts[1:], max_starts[:-1] + 1)
                yield table, concat_ranges(
                    min_starts, np.maximum(max_starts - min_starts + 1, 0)
                )

    def _verified(
        self, item_idx: int, text: np.ndarray, starts: np.ndarray
    ) -> list[tuple]:
        """Return the full item's best occurrence near the sorted `starts`, if it is within the distance threshold."""
        pattern = self._items.values[
            self._items.offsets[item_idx] : self._items.offsets[item_idx + 1]
        ].tolist()
        item_length, occurrences = len(pattern), []
        for cluster in np.split(
            starts, np.flatnonzero(np.diff(starts) > 3 * item_length) + 1
        ):
            offset = max(int(cluster[0]) - item_length, 0)
            edits, start, end = find_best_occurrence(
                pattern, text[offset : cluster[-1] + 2 * item_length].tolist()
            )
            occurrences.append((edits, item_length, offset + start, offset + end))
        best_match = min(occurrences)
        return (
            [(self._ids[item_idx], *best_match)]
            if best_match[0] <= self._distance * item_length
            else []
        )


def _find_candidates(
    table: _SegmentHashTable, words: WordBatch, starts: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield (text index, item index, implied start word) rows for windows that share a hash key with an item."""
    for offset in range(0, len(starts), _WINDOWS_PER_BATCH):
        batch_starts = starts[offset : offset + _WINDOWS_PER_BATCH]
        rows = np.searchsorted(words.offsets, batch_starts, side="right") - 1
        positions = batch_starts[:, None] + np.arange(table.length)
        keys = table.walks.keys(
            words.hashes.take(positions, mode="clip")
            * (positions < words.offsets[rows + 1, None])
        )
        low, high = (
            np.searchsorted(table.keys, keys.ravel(), side)
            for side in ("left", "right")
        )
        window_idx = (
            offsets_to_row_indices(counts_to_offsets(high - low)) // keys.shape[1]
        )
        entry_idx = concat_ranges(low, high - low)
        item_starts = (batch_starts - words.offsets[rows])[window_idx] - table.places[
            entry_idx
        ]
        yield np.column_stack([rows[window_idx], table.items[entry_idx], item_starts])
