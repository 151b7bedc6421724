"""Remove passages that are exact or near duplicates of text in an earlier document, using seed-chain-align.

1. A text's seeds are all its short word k-mers and the minimizers of its long ones. Every seed is joined to its first
   occurrence in the corpus, so a passage in n documents produces n matches rather than one per pair.
2. The matches between a document and each source are chained.
3. The source excerpt around each chain is joined to the document, and the passages that align with it are removed.
4. Every window of the minimum passage length is also joined to its first occurrence, and removed if any of it remains.
   This guarantees that no exact repeat is left, regardless of which documents contained parts of it first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.batches import (
    run_start_mask,
    counts_to_offsets,
    offsets_to_row_indices,
    to_binary_array,
    make_text_udf,
    concat_ranges,
    iter_runs,
    to_text_buffer,
    split_text_batches,
)
from riskframe.llm.chaining import (
    Match,
    align_passages,
    build_collinear_chains,
    passes_bigram_filter,
    hash_bigrams,
    extend_match_to_passage,
)
from riskframe.llm.occurrences import map_hits, build_seeds
from riskframe.llm.spans import merge_spans, remove_spans
from riskframe.llm.staging import (
    wrap_with_doc_key,
    limit_arrow_batch_size,
    stored,
    unwrap_with_result,
)
from riskframe.llm.words import (
    HashBatch,
    WordBatch,
    hash_ngrams,
    shingles,
    split_words,
    sliding_window_argmin,
)

# Source excerpt bounds are rounded to multiples of this, so that many chains can share one excerpt.
_EXCERPT_STEP = 32
# Fewer short seeds than this near one diagonal are treated as a chance match on a common phrase.
_MIN_SUPPORTING_HITS = 3
_EXCERPT_KEY = ["source", "first_word", "stop_word"]
_PASSAGE_FIELDS = "start_word: long, end_word: long, source_id: long, source_start: long, source_end: long, edits: long"
_RESULT_SCHEMA = f"text string, n_words long, n_removed_words long, passages array<struct<{_PASSAGE_FIELDS}>>"


@dataclass(frozen=True)
class PassageSearchConfig:
    """Matching thresholds and seeding parameters for duplicate passage search.

    A passage has at least `min_words` words, of which a fraction of at least `min_identity` is unedited, and at most
    `max_gap_edits` consecutive edits. It begins and ends with unchanged words.

    Every k-mer of `short_words` words is a seed, so a passage shares seeds with its source wherever its edits fall.
    Short k-mers often occur first in an unrelated text, so a minimizer of `seed_words` words is also selected from
    every window of `seed_window` k-mers.
    """

    min_words: int = 50
    min_identity: float = 0.8
    max_gap_edits: int = 12
    seed_words: int = 8
    seed_window: int = 12
    gap_cost: float = 0.25

    @property
    def short_words(self) -> int:
        """The largest k for which every passage retains `_MIN_SUPPORTING_HITS` intact k-mers (4 by default).

        The bound follows from each edit breaking at most k k-mers.
        """
        max_edits = self.min_words * (1 - self.min_identity)
        return max(
            min(
                math.floor(
                    (self.min_words + 1 - _MIN_SUPPORTING_HITS) / (max_edits + 1)
                ),
                self.seed_words,
            ),
            1,
        )


class _Chain(NamedTuple):
    """Matches against a source `excerpt` that starts at `first_word`. Source positions are relative to the excerpt."""

    source_id: int | None
    first_word: int
    matches: list[Match]
    excerpt: np.ndarray


def remove_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Remove from each `text` of `docs` (doc_id, text) the passages that also occur in a document with a smaller id.

    Words are split on ASCII whitespace and compared ignoring ASCII case. The first occurrence is kept, as is text that
    only repeats within one document. Adds `n_words` (before removal), `n_removed_words` and `passages`, each with its
    word range, its `source_id` and source range, and the number of `edits` between the two. A passage is removed
    together with its trailing whitespace.

    A null text stays null and has zero words. Every row is a separate document: a repeated row counts as a duplicate,
    and rows with a null id are ordered last. Existing columns with the three output names are overwritten; all others
    are preserved.
    """
    keyed_docs = wrap_with_doc_key(docs)
    with limit_arrow_batch_size(docs.sparkSession):
        schema = "doc long, source long, first_word long, stop_word long, matches array<array<long>>"
        chains = stored(
            map_hits(
                keyed_docs,
                partial(_extract_seeds, search),
                partial(_chain_hits, search),
                schema,
            ),
            "chains",
        )
        schema = "doc long, source long, start int, source_start int, length int, times int, period int"
        repeats = stored(
            map_hits(
                keyed_docs,
                partial(_extract_kmer_seeds, search.min_words),
                _merge_adjacent_windows,
                schema,
            ),
            "repeats",
        )
        excerpts = stored(_fetch_source_excerpts(chains, keyed_docs), "excerpts")

    repeats = repeats.join(
        keyed_docs.selectExpr("doc AS source", "doc_id AS source_id"), "source"
    )
    repeat_struct = F.struct(
        "start", "length", "source_id", "source_start", "times", "period"
    )
    repeats = repeats.groupBy("doc").agg(
        F.sort_array(F.collect_list(repeat_struct)).alias("repeats")
    )

    chain_struct = F.struct("source", "source_id", "first_word", "matches", "words")
    chains_by_doc = (
        chains.join(excerpts, _EXCERPT_KEY)
        .groupBy("doc")
        .agg(F.collect_list(chain_struct).alias("chains"))
    )
    result_col = make_text_udf(
        partial(_remove_passages_from_batch, search), _RESULT_SCHEMA
    )("text", "chains", "repeats")
    return unwrap_with_result(
        keyed_docs.join(chains_by_doc, "doc", "left")
        .join(repeats, "doc", "left")
        .withColumn("result", result_col),
        "result",
    )


def _extract_seeds(
    search: PassageSearchConfig, words: WordBatch, docs: np.ndarray
) -> np.ndarray:
    """Return the short k-mer and minimizer seeds, concatenated as bytes to avoid NumPy's field-by-field copy."""
    kmer_seeds = _extract_kmer_seeds(search.short_words, words, docs)
    minimizer_seeds = _extract_minimizer_seeds(search, words, docs)
    return np.concatenate(
        [kmer_seeds.view(np.uint8), minimizer_seeds.view(np.uint8)]
    ).view(kmer_seeds.dtype)


def _extract_kmer_seeds(width: int, words: WordBatch, docs: np.ndarray) -> np.ndarray:
    counts = np.maximum(np.diff(words.offsets) - width + 1, 0)
    indices = concat_ranges(words.offsets[:-1], counts)
    starts = indices - np.repeat(words.offsets[:-1], counts)
    return build_seeds(
        hash_ngrams(words.hashes, width)[indices],
        np.repeat(docs, counts),
        starts,
        width,
    )


def _extract_minimizer_seeds(
    search: PassageSearchConfig, words: WordBatch, docs: np.ndarray
) -> np.ndarray:
    kmers, offsets = shingles(words, search.seed_words)
    windows = concat_ranges(
        offsets[:-1],
        np.maximum(
            np.diff(words.offsets) - search.seed_words - search.seed_window + 2, 0
        ),
    )
    positions = sliding_window_argmin(kmers, search.seed_window)[windows]
    positions = positions[run_start_mask(positions)]
    rows = np.searchsorted(offsets, positions, side="right") - 1
    hashes = kmers[positions] + _count_recent_occurrences(
        kmers[positions], rows, positions, search.min_words
    ).view(np.uint64)
    return build_seeds(hashes, docs[rows], positions - offsets[rows], search.seed_words)


def _count_recent_occurrences(
    kmers: np.ndarray, rows: np.ndarray, starts: np.ndarray, reset_gap: int
) -> np.ndarray:
    """Count each k-mer's previous occurrences in its row, restarting after a gap of at least `reset_gap` words.

    Adding the count to the hash lets periodic texts match period by period.
    """
    order = np.argsort(kmers, kind="stable")
    indices = np.arange(len(kmers))
    is_run_start = run_start_mask(kmers[order], rows[order])
    is_run_start[1:] |= np.diff(starts[order]) >= reset_gap
    counts = np.empty(len(kmers), np.int64)
    counts[order] = indices - np.maximum.accumulate(indices * is_run_start)
    return counts


def _normalise_hits(width: int, hits: np.ndarray) -> np.ndarray:
    """Expand the hits into k-mers of `width` words, sorted and deduplicated by document, source and start.

    Among duplicates, the k-mer from the longest hit is kept.
    """
    counts = hits["length"] - width + 1
    hits = np.repeat(hits, counts)
    shifts = concat_ranges(np.zeros_like(counts), counts)
    hits["start"] += shifts
    hits["source_start"] += shifts
    hits = hits.take(
        np.lexsort(
            (
                hits["source_start"],
                -hits["length"],
                hits["start"],
                hits["source"],
                hits["doc"],
            )
        )
    )
    return hits.compress(run_start_mask(hits["doc"], hits["source"], hits["start"]))


def _is_supported(search: PassageSearchConfig, hits: np.ndarray) -> np.ndarray:
    """Return a mask of the sorted hits that belong to a cluster of at least `_MIN_SUPPORTING_HITS`.

    Hits are clustered per document and source, first by diagonal and then by position.
    """
    cluster_ids = np.cumsum(run_start_mask(hits["doc"], hits["source"]))
    for values in hits["source_start"] - hits["start"], hits["start"]:
        keys = (cluster_ids << 33) + values
        order = np.argsort(keys)
        cluster_ids[order] = counts_to_offsets(np.diff(keys[order]) > search.min_words)
    return np.bincount(cluster_ids)[cluster_ids] >= min(
        _MIN_SUPPORTING_HITS, search.min_words * search.min_identity
    )


def _chain_hits(
    search: PassageSearchConfig, hits: np.ndarray
) -> Iterator[pa.RecordBatch]:
    width = search.short_words
    hits = _normalise_hits(width, hits)
    hits = hits.compress(_is_supported(search, hits))
    if not len(hits):
        return
    docs, sources, starts, source_starts = (
        hits[name] for name in ("doc", "source", "start", "source_start")
    )
    # Merge overlapping or adjacent seeds on the same diagonal into a single match.
    is_first = run_start_mask(docs, sources, source_starts - starts)
    is_first[1:] |= np.diff(starts) > width
    lengths = starts[np.roll(is_first, -1)] - starts[is_first] + width
    matches = list(
        map(
            Match,
            starts[is_first].tolist(),
            source_starts[is_first].tolist(),
            lengths.tolist(),
        )
    )
    docs, sources = docs[is_first], sources[is_first]

    pair_indices, chains = [], []
    for start, stop in iter_runs(docs, sources):
        pair_matches = matches[start:stop]
        chains += (
            build_collinear_chains(pair_matches, search.gap_cost, overlap=width - 1)
            if len(pair_matches) > 1
            else [pair_matches]
        )
        pair_indices += [start] * (len(chains) - len(pair_indices))
    excerpt_starts = (
        np.array([chain[0].source_start for chain in chains]) - 2 * search.min_words
    )
    excerpt_stops = (
        np.array([chain[-1].source_start + chain[-1].length for chain in chains])
        + 2 * search.min_words
    )
    yield pa.record_batch(
        {
            "doc": docs[pair_indices],
            "source": sources[pair_indices],
            "first_word": np.maximum(
                excerpt_starts - excerpt_starts % _EXCERPT_STEP, 0
            ),
            "stop_word": excerpt_stops + -excerpt_stops % _EXCERPT_STEP,
            "matches": pa.array(chains, pa.list_(pa.list_(pa.int64()))),
        }
    )


def _merge_adjacent_windows(hits: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Merge windows that are consecutive in both the document and the source into a single repeat.

    In periodic text every period matches the same source words, so these repeats are run-length encoded as one row:
    `times` occurrences, spaced `period` words apart.
    """
    hits = hits.take(np.lexsort((hits["start"], hits["doc"])))
    indices = np.arange(len(hits))
    is_first = run_start_mask(
        hits["doc"],
        hits["source"],
        hits["start"] - indices,
        hits["source_start"] - indices,
    )
    repeats = hits.compress(is_first)
    repeats["length"] += hits["start"][np.roll(is_first, -1)] - repeats["start"]
    periods = np.roll(repeats["start"], -1) - repeats["start"]
    is_run_start = run_start_mask(
        repeats["doc"], repeats["source"], repeats["source_start"], repeats["length"]
    )
    is_run_start[2:] |= ~is_run_start[1:-1] & (periods[1:-1] != periods[:-2])
    run_lengths = np.diff(np.flatnonzero(is_run_start), append=len(repeats)).astype(
        np.int32
    )
    columns = {
        name: repeats[name][is_run_start]
        for name in ("doc", "source", "start", "source_start", "length")
    }
    yield pa.record_batch(
        {
            **columns,
            "times": run_lengths,
            "period": periods[is_run_start] * (run_lengths > 1),
        }
    )


def _fetch_source_excerpts(chains: DataFrame, keyed_docs: DataFrame) -> DataFrame:
    """Return each distinct excerpt referenced by `chains`, with its `source_id` and its `words` as 32-bit hashes."""

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = split_words(batch["text"])
            excerpt_keys = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
            rows = offsets_to_row_indices(batch["wanted"].offsets.to_numpy())
            first_words = excerpt_keys["first_word"].to_numpy()
            counts = (
                np.minimum(
                    excerpt_keys["stop_word"].to_numpy(), np.diff(words.offsets)[rows]
                )
                - first_words
            )
            hashes = words.hashes.astype(np.uint32)[
                concat_ranges(words.offsets[rows] + first_words, counts)
            ]
            with_source_id = excerpt_keys.append_column(
                "source_id", batch["doc_id"].take(rows)
            )
            yield with_source_id.append_column(
                "words", to_binary_array(hashes, counts_to_offsets(counts))
            )

    keys_by_source = chains.groupBy(F.col("source").alias("doc")).agg(
        F.collect_set(F.struct(*_EXCERPT_KEY)).alias("wanted")
    )
    sources = keyed_docs.select("doc", "doc_id", "text").join(keys_by_source, "doc")
    return sources.mapInArrow(
        extract_excerpts,
        "source long, first_word long, stop_word long, source_id long, words binary",
    )


def _remove_passages_from_batch(
    search: PassageSearchConfig, texts: pa.Array, chains: pa.Array, repeats: pa.Array
) -> list[tuple]:
    words = split_words(texts)
    offsets = to_text_buffer(texts).offsets
    results = []
    columns = (
        texts.cast(pa.binary()).to_pylist(),
        _iter_ranked_chains(chains),
        repeats.to_pylist(),
    )
    for row, (data, doc_chains, doc_repeats) in enumerate(zip(*columns)):
        doc_slice = slice(*words.offsets[row : row + 2])
        passages = (
            _align_chains(search, words.hashes[doc_slice].astype(np.uint32), doc_chains)
            if doc_chains
            else []
        )
        passages += (
            _cover_remaining_repeats(
                search.min_words,
                doc_slice.stop - doc_slice.start,
                passages,
                doc_repeats,
            )
            if doc_repeats
            else []
        )
        passages.sort(key=lambda passage: passage[:2])
        spans = (
            merge_spans(*np.array([passage[:2] for passage in passages]).T)
            if passages
            else []
        )
        if spans:
            byte_offsets = np.append(words.starts[doc_slice] - offsets[row], len(data))
            data = remove_spans(
                data, [(byte_offsets[start], byte_offsets[end]) for start, end in spans]
            )
        results.append(
            (
                data,
                doc_slice.stop - doc_slice.start,
                sum(end - start for start, end in spans),
                passages,
            )
        )
    return results


def _iter_ranked_chains(column: pa.Array) -> Iterator[list[_Chain]]:
    """Yield each document's chains by descending matched word count. They are decoded by column, not value by value."""
    chains = column.flatten()
    doc_offsets = counts_to_offsets(column.value_lengths().fill_null(0).to_numpy())
    chain_offsets = counts_to_offsets(
        chains.field("matches").value_lengths().to_numpy()
    )
    starts, source_starts, lengths = (
        chains.field("matches").flatten().flatten().to_numpy().reshape(-1, 3).T
    )
    first_words = chains.field("first_word").to_numpy()
    excerpts = to_text_buffer(chains.field("words"))
    source_starts = source_starts - first_words[offsets_to_row_indices(chain_offsets)]
    matches = list(
        map(Match, starts.tolist(), source_starts.tolist(), lengths.tolist())
    )
    hashes = excerpts.data.view(np.uint32)
    fields = (
        chains.field("source_id").to_pylist(),
        first_words.tolist(),
        (matches[start:stop] for start, stop in pairwise(chain_offsets.tolist())),
        HashBatch(hashes, excerpts.offsets // hashes.itemsize).rows(),
    )
    decoded = list(map(_Chain, *fields))
    matched_words = np.diff(counts_to_offsets(lengths)[chain_offsets])
    order = np.lexsort(
        (
            starts[chain_offsets[:-1]],
            chains.field("source").to_numpy(),
            -matched_words,
            offsets_to_row_indices(doc_offsets),
        )
    )
    ranked = [decoded[index] for index in order.tolist()]
    return (ranked[start:stop] for start, stop in pairwise(doc_offsets.tolist()))


def _align_chains(
    search: PassageSearchConfig, words: np.ndarray, chains: list[_Chain]
) -> list[tuple]:
    """Align the chains in order, skipping any that are already covered by the passages found so far.

    This alignment stops where edits are dense, so each match that is still uncovered afterwards is extended with the
    more expensive exact method.
    """

    def has_uncovered_words(first: Match, last: Match) -> bool:
        return is_covered.find(0, first.start, last.start + last.length) >= 0

    def record_passage(
        chain: _Chain,
        start: int,
        end: int,
        source_start: int,
        source_end: int,
        edits: int,
    ) -> None:
        is_covered[start:end], shift = b"\1" * (end - start), chain.first_word
        passages.append(
            (
                start,
                end,
                chain.source_id,
                source_start + shift,
                source_end + shift,
                edits,
            )
        )

    passages = []
    aligned_chains = []
    doc_words = words.tolist()
    bigrams = hash_bigrams(words)
    is_covered = bytearray(len(words))
    thresholds = search.min_words, search.min_identity, search.max_gap_edits
    for chain in chains:
        if not has_uncovered_words(chain.matches[0], chain.matches[-1]):
            continue
        if passes_bigram_filter(
            bigrams,
            hash_bigrams(chain.excerpt),
            chain.matches,
            search.min_words,
            search.min_identity,
        ):
            aligned_chains.append(chain)
            for passage in align_passages(
                doc_words, chain.excerpt.tolist(), chain.matches, *thresholds
            ):
                record_passage(chain, *passage)
    for chain in aligned_chains:
        if not has_uncovered_words(chain.matches[0], chain.matches[-1]):
            continue
        source_words = chain.excerpt.tolist()
        for match in chain.matches:
            if has_uncovered_words(match, match) and (
                passage := extend_match_to_passage(
                    doc_words, source_words, match, *thresholds
                )
            ):
                record_passage(chain, *passage)
    return passages


def _cover_remaining_repeats(
    width: int, n_words: int, passages: list[tuple], repeats: list[dict]
) -> list[tuple]:
    """Return additional passages for the parts of the exact `repeats` that `passages` do not cover.

    The starts and ends of `repeats` must both be ascending. Each new passage is trimmed to the uncovered words, but to
    no fewer than `width` words.
    """
    new_passages = []
    is_covered = np.zeros(n_words, bool)
    for start, end, *_ in passages:
        is_covered[start:end] = True
    occurrences = [
        (run["start"] + i * run["period"], run)
        for run in repeats
        for i in range(run["times"])
    ]
    for (start, repeat), (next_start, _) in pairwise([*occurrences, (n_words, None)]):
        end = start + repeat["length"]
        shift = repeat["source_start"] - start
        if is_covered[start : min(end, next_start)].all():
            continue
        uncovered = start + np.flatnonzero(~is_covered[start:end])
        start = min(int(uncovered[0]), end - width)
        end = max(int(uncovered[-1]) + 1, start + width)
        is_covered[start:end] = True
        new_passages.append(
            (start, end, repeat["source_id"], start + shift, end + shift, 0)
        )
    return new_passages
