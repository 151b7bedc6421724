"""Exact edit distance between sequences, using bit-parallel dynamic programming (Myers, 1999)."""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Sequence
from typing import NamedTuple

Symbols = Sequence[Hashable]


class Occurrence(NamedTuple):
    edits: int
    start: int
    end: int


def edit_distance(left: Symbols, right: Symbols) -> int:
    """Return the Levenshtein distance: the minimum number of insertions, deletions and substitutions."""
    return [*_iter_last_dp_row(left, right, anchored=True)][-1] if left else len(right)


def find_best_occurrence(pattern: Symbols, text: Symbols) -> Occurrence:
    """Return the span of `text` closest to a non-empty `pattern`, breaking ties by earliest end, then shortest span."""
    distances_by_end = [*_iter_last_dp_row(pattern, text, anchored=False)]
    edits = min(distances_by_end)
    end = distances_by_end.index(edits)
    distances_by_length = _iter_last_dp_row(
        pattern[::-1], text[:end][::-1], anchored=True
    )
    return Occurrence(
        edits,
        end
        - next(
            length for length, cost in enumerate(distances_by_length) if cost == edits
        ),
        end,
    )


def _iter_last_dp_row(pattern: Symbols, text: Symbols, anchored: bool) -> Iterator[int]:
    """Yield the distance from `pattern` to each prefix of `text`, or to its closest suffix if not `anchored`."""
    symbol_masks: dict[Hashable, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    distance = len(pattern)
    full_mask = (1 << distance) - 1
    high_bit = 1 << (distance - 1)
    vert_pos, vert_neg = full_mask, 0
    yield distance
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        horiz_pos = horiz_pos << 1 | anchored
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
        yield distance
