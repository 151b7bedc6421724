"""Collinear chaining of matches between two texts (Abouelhoda and Ohlebusch, 2005), and alignment along a chain."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np

from riskframe.llm.edits import edit_distance

_BIGRAM_BUCKETS = 1 << 15
_STRIDE = 16
_RESYNC_WORDS = 3
_MAX_SKIP = 4
# The (text, source) word counts that an extension may skip to resynchronize after an edit, lowest cost first.
_SKIPS = sorted(
    product(range(_MAX_SKIP + 1), repeat=2),
    key=lambda skip: (max(skip), abs(skip[0] - skip[1])),
)[1:]


class Match(NamedTuple):
    """A match of `length` words, at `start` in a text and at `source_start` in an earlier source text."""

    start: int
    source_start: int
    length: int


class Passage(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


class _PrefixMaxTree:
    """Fenwick tree for prefix-maximum queries over (value, label) entries. Positions are 1-based."""

    def __init__(self, size: int) -> None:
        self._nodes = [(-math.inf, -1)] * (size + 1)

    def offer(self, position: int, entry: tuple[float, int]) -> None:
        while position < len(self._nodes):
            self._nodes[position] = max(self._nodes[position], entry)
            position += position & -position

    def best(self, position: int) -> tuple[float, int]:
        entry = self._nodes[0]
        while position:
            entry = max(entry, self._nodes[position])
            position &= position - 1
        return entry


def build_collinear_chains(
    matches: Sequence[Match], gap_cost: float, overlap: int = 0
) -> list[list[Match]]:
    """Group matches into chains that advance in both texts, highest-scoring chain first.

    A chain's score is its matched word count, minus `gap_cost` per word between consecutive matches in either text.
    The gap cost decomposes into one term per match, so finding the best predecessor is a prefix-maximum query.
    `matches` must be sorted by position in the text, and each may overlap the next by up to `overlap` words.
    """
    source_ends = sorted(
        match.source_start + match.length - overlap for match in matches
    )
    tree = _PrefixMaxTree(len(matches))
    scores = []
    predecessors = {}
    for index, (start, source_start, length) in enumerate(matches):
        value, predecessor = tree.best(bisect_right(source_ends, source_start))
        gain = value - gap_cost * (start + source_start)
        scores.append(length + max(gain, 0))
        predecessors[index] = predecessor if gain > 0 else None
        end = start + length - overlap
        source_end = source_start + length - overlap
        tree.offer(
            bisect_right(source_ends, source_end),
            (scores[-1] + gap_cost * (end + source_end), index),
        )

    chains = []
    for index in sorted(predecessors, key=scores.__getitem__, reverse=True):
        chain = []
        while index in predecessors:
            chain.append(matches[index])
            index = predecessors.pop(index)
        if chain:
            chains.append(chain[::-1])
    return chains


def align_passages(
    text: list[int],
    source: list[int],
    chain: Sequence[Match],
    min_words: int,
    min_identity: float,
    max_gap: int,
) -> Iterator[Passage]:
    """Align two texts along a chain and yield the passages that meet the length and identity thresholds.

    Matches are extended word by word, and the remaining gaps are scored by edit distance. A span with too many
    edits, in total or in a single gap, is split at the gap with the most edits.
    """
    matches = _find_exact_matches(text, source, chain)
    gap_edits = [
        edit_distance(
            text[a.start + a.length : b.start],
            source[a.source_start + a.length : b.source_start],
        )
        for a, b in pairwise(matches)
    ]
    stack = [(0, len(matches) - 1)] if matches else []
    while stack:
        low, high = stack.pop()
        first = matches[low]
        last = matches[high]
        span_edits = gap_edits[low:high]
        n_words = last.start + last.length - first.start
        if n_words < min_words:
            continue
        if (
            max(span_edits, default=0) <= max_gap
            and (n_words - sum(span_edits)) / n_words >= min_identity
        ):
            source_end = last.source_start + last.length
            yield Passage(
                first.start,
                first.start + n_words,
                first.source_start,
                source_end,
                sum(span_edits),
            )
        else:
            split_index = low + span_edits.index(max(span_edits))
            stack += [(split_index + 1, high), (low, split_index)]


def extend_match_to_passage(
    text: list[int],
    source: list[int],
    match: Match,
    min_words: int,
    min_identity: float,
    max_gap: int,
) -> Passage | None:
    """Extend an exact match to the longest passage that meets the thresholds, even across closely spaced edits."""
    start, source_start, length = match
    end = start + length
    source_end = source_start + length
    limits = min_words, min_identity, max_gap
    backward = _iter_furthest_reaches(
        text[max(start - 2 * len(source), 0) : start][::-1],
        source[:source_start][::-1],
        *limits,
    )
    forward = _iter_furthest_reaches(
        text[end : end + 2 * len(source)], source[source_end:], *limits
    )
    best, best_length = None, min_words - 1
    for (left, source_left, left_edits), (right, source_right, right_edits) in product(
        backward, forward
    ):
        n_words = left + length + right
        edits = left_edits + right_edits
        if n_words > best_length and (n_words - edits) / n_words >= min_identity:
            best = Passage(
                start - left,
                end + right,
                source_start - source_left,
                source_end + source_right,
                edits,
            )
            best_length = n_words
    return best


def hash_bigrams(word_hashes: np.ndarray) -> np.ndarray:
    """Map each pair of adjacent 32-bit word hashes to a bigram hash bucket."""
    return ((word_hashes[:-1] * 31 + word_hashes[1:]) & (_BIGRAM_BUCKETS - 1)).astype(
        np.intp
    )


def passes_bigram_filter(
    bigrams: np.ndarray,
    source_bigrams: np.ndarray,
    chain: Sequence[Match],
    min_words: int,
    min_identity: float,
) -> bool:
    """Cheaply check whether a chain could contain a passage, with no false negatives. An edit changes at most two
    bigrams (see `hash_bigrams`), so the text must contain most bigrams of some sufficiently long span of the source.
    """
    max_span = math.ceil((len(source_bigrams) + 1) / max(min_identity, 1e-9))
    min_ratio = 2 * min_identity - 1
    in_text = np.zeros(_BIGRAM_BUCKETS, bool)
    in_text[bigrams[max(chain[0].start - max_span, 0) : chain[-1].start + max_span]] = (
        True
    )
    is_shared = in_text[source_bigrams]
    min_bigrams = max(int(min_words * min_identity) - 1, 0)
    if np.count_nonzero(is_shared) - min_ratio * min_bigrams < min_ratio - 1 - 1e-6:
        return False
    prefix_sums = np.zeros(len(source_bigrams) + 1)
    np.add.accumulate(is_shared - min_ratio, out=prefix_sums[1:])
    end_sums = prefix_sums[min_bigrams:]
    return (
        len(end_sums) > 0
        and (end_sums - np.minimum.accumulate(prefix_sums[: len(end_sums)])).max()
        >= min_ratio - 1 - 1e-6
    )


def _iter_furthest_reaches(
    text: list[int],
    source: list[int],
    min_words: int,
    min_identity: float,
    max_gap: int,
) -> Iterator[tuple[int, int, int]]:
    """Yield the furthest-reaching (text end, source end, edits) that end on a match (Landau and Vishkin, 1989).

    A diagonal is pruned once it would need more than `min_words` further words to offset its edits, since those
    words would form a passage on their own.
    """
    prefix_length = _common_prefix_length(text, source, 0, 0)
    if _have_diverged(text, source, prefix_length, prefix_length, max_gap):
        yield prefix_length, prefix_length, 0
        return
    frontier = {0: (0, 0)}
    edits = 0
    size = len(text)
    source_size = len(source)
    while frontier:
        furthest, next_frontier = (), {}
        for diagonal, (start, gap) in frontier.items():
            pos = start
            stop = size if size + diagonal < source_size else source_size - diagonal
            while pos < stop and text[pos] == source[pos + diagonal]:
                pos += 1
            if pos > start or not edits:
                furthest = max(furthest, (pos, pos + diagonal, edits))
                gap = 0
            if (
                pos < stop
                and gap < max_gap
                and edits <= (pos + min_words) * (1 - min_identity)
            ):
                for next_diagonal in diagonal - 1, diagonal:
                    if (
                        next_diagonal not in next_frontier
                        or pos >= next_frontier[next_diagonal][0]
                    ):
                        next_frontier[next_diagonal] = pos + 1, gap + 1
                # Diagonals are visited in ascending order, so `diagonal + 1` has no entry yet.
                next_frontier[diagonal + 1] = pos, gap + 1
        if furthest:
            yield furthest
        frontier, edits = next_frontier, edits + 1


def _have_diverged(
    text: list[int], source: list[int], pos: int, source_pos: int, max_skip: int
) -> bool:
    """Return True if no matching word can be reached by skipping up to `max_skip` words in each text."""
    return set(text[pos : pos + max_skip + 1]).isdisjoint(
        source[source_pos : source_pos + max_skip + 1]
    )


def _common_prefix_length(
    text: list[int], source: list[int], pos: int, source_pos: int
) -> int:
    """Count the consecutive matching words starting at `pos` in the text and `source_pos` in the source."""
    end = pos
    shift = source_pos - pos
    stop = min(len(text), len(source) - source_pos + pos)
    while (
        end + _STRIDE <= stop
        and text[end : end + _STRIDE] == source[end + shift : end + shift + _STRIDE]
    ):
        end += _STRIDE
    while end < stop and text[end] == source[end + shift]:
        end += 1
    return end - pos


def _find_exact_matches(
    text: list[int], source: list[int], chain: Sequence[Match]
) -> list[Match]:
    """Return the ordered, non-overlapping exact matches in and around the chain's seed matches."""
    matches: list[Match] = []
    prev_end = prev_source_end = 0
    for seed in chain:
        offset = -1
        while (
            offset := max(
                offset + 1, prev_end - seed.start, prev_source_end - seed.source_start
            )
        ) < seed.length:
            pos, source_pos = seed.start + offset, seed.source_start + offset
            if text[pos] == source[source_pos]:
                lookback = 2 * min(pos - prev_end, source_pos - prev_source_end)
                low = max(pos - lookback, prev_end)
                source_low = max(source_pos - lookback, prev_source_end)
                backward = text[low:pos][::-1], source[source_low:source_pos][::-1]
                matches += [
                    Match(pos - a - n, source_pos - b - n, n)
                    for a, b, n in _extend_matches(*backward, 0, 0)
                ][::-1]
                matches += _extend_matches(text, source, pos, source_pos)
                prev_end = matches[-1].start + matches[-1].length
                prev_source_end = matches[-1].source_start + matches[-1].length
    return matches


def _extend_matches(
    text: list[int], source: list[int], pos: int, source_pos: int
) -> Iterator[Match]:
    """Yield successive exact matches, skipping small edits as long as the texts resynchronize after them."""
    while True:
        if length := _common_prefix_length(text, source, pos, source_pos):
            yield Match(pos, source_pos, length)
        pos = pos + length
        source_pos = source_pos + length
        if _have_diverged(text, source, pos, source_pos, _MAX_SKIP):
            return
        for skip, source_skip in _SKIPS:
            lookahead = text[pos + skip : pos + skip + _RESYNC_WORDS]
            if (
                len(lookahead) == _RESYNC_WORDS
                and lookahead
                == source[
                    source_pos + source_skip : source_pos + source_skip + _RESYNC_WORDS
                ]
            ):
                pos = pos + skip
                source_pos = source_pos + source_skip
                break
        else:
            return
