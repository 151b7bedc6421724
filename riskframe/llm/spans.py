"""Utilities for half-open [start, end) text spans."""

from __future__ import annotations

import numpy as np


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    if not len(starts):
        return []
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return list(
        zip(starts[np.append(0, gaps + 1)].tolist(), ends[np.append(gaps, -1)].tolist())
    )


def remove_spans(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Return `data` with `spans` removed. The spans must be sorted and disjoint."""
    bounds = [0, *(bound for span in spans for bound in span), len(data)]
    return b"".join(data[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
