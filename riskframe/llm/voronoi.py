"""Exact set similarity self-join on Jaccard distance, using recursive Voronoi partitioning (Jacox and Samet, 2008).

Jaccard distance depends only on the sizes of two sets and of their symmetric difference. XORing both sets with the
same elements leaves that difference unchanged, so near duplicates are stored as small deltas from a common core.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from riskframe.llm.batches import (
    counts_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)

NUM_PIVOTS = 16
# Split a region only if its subregions together contain at most this fraction of the pairs.
MAX_PAIR_SHARE = 0.75


def find_majority_elements(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the elements that occur in more than half of the sets."""
    elements, counts = np.unique(np.concatenate(sets), return_counts=True)
    return elements[2 * counts > len(sets)]


class SetIndex:
    """Inverted index for one-to-all Jaccard distances. `sizes` holds the original set sizes, before delta encoding."""

    def __init__(
        self, sets: Sequence[np.ndarray], sizes: np.ndarray, core: np.ndarray
    ) -> None:
        self.deviations = [
            np.setxor1d(elements, core, assume_unique=True) for elements in sets
        ]
        self._sizes, self._counts = sizes, np.array(
            [len(elements) for elements in self.deviations]
        )
        elements = np.concatenate(self.deviations)
        order = np.argsort(elements)
        self._elements, self._owners = (
            elements[order],
            offsets_to_row_indices(counts_to_offsets(self._counts))[order],
        )

    def distances(self, pivot: int) -> np.ndarray:
        low, high = (
            np.searchsorted(self._elements, self.deviations[pivot], side)
            for side in ("left", "right")
        )
        overlaps = np.bincount(
            self._owners[concat_ranges(low, high - low)], minlength=len(self._sizes)
        )
        sym_diff_sizes = self._counts + self._counts[pivot] - 2 * overlaps
        return 2 * sym_diff_sizes / (self._sizes + self._sizes[pivot] + sym_diff_sizes)


def compute_region_membership(distances: np.ndarray, radius: float) -> np.ndarray:
    """Return a mask of the sets in each pivot's region, given `distances` with shape (pivots, sets).

    Each set is assigned to its nearest pivot. By the triangle inequality, it can match a set assigned to another
    pivot only if that pivot is at most `2 * radius` farther away. It is replicated to each such region with a lower
    index than its own.
    """
    is_near = distances - distances.min(axis=0) <= 2 * radius + 1e-12
    return is_near & (np.arange(len(distances))[:, None] <= distances.argmin(axis=0))


def find_close_pairs(
    sets: Sequence[np.ndarray], sizes: np.ndarray, radius: float, classes: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (pivot, neighbors within `radius`, distances) tuples. A pair may be yielded more than once.

    Every close pair that spans two different `classes` is found. The caller may merge classes during iteration to
    avoid pairwise comparisons within a large group of near duplicates.
    """
    regions = [np.arange(len(sets))]
    while regions:
        members = regions.pop()
        region_sets = [sets[member] for member in members]
        index = SetIndex(
            region_sets,
            sizes[members],
            find_majority_elements(_sample_pivots(region_sets)),
        )
        is_pending = np.ones(len(members), bool)
        while len(
            pivots := _sample_pivots(
                np.flatnonzero(
                    is_pending & _minority_class_mask(classes[members], is_pending)
                )
            )
        ):
            distances = np.array([index.distances(pivot) for pivot in pivots])
            for pivot, pivot_distances in zip(pivots, distances):
                is_pending[pivot] = False
                if len(
                    neighbors := np.flatnonzero(
                        is_pending & (pivot_distances <= radius)
                    )
                ):
                    yield members[pivot], members[neighbors], pivot_distances[neighbors]
            subregions = [
                members[mask]
                for mask in compute_region_membership(distances, radius) & is_pending
            ]
            if (
                sum(len(subregion) ** 2 for subregion in subregions)
                <= MAX_PAIR_SHARE * is_pending.sum() ** 2
            ):
                regions += [subregion for subregion in subregions if len(subregion) > 1]
                break


def merge_close_classes(
    sets: Sequence[np.ndarray], sizes: np.ndarray, radius: float, classes: np.ndarray
) -> np.ndarray:
    """Merge `classes` (zero-based labels) that have sets within `radius` of each other and return the new labels."""
    classes = classes.copy()
    for pivot, neighbors, _ in find_close_pairs(sets, sizes, radius, classes):
        linked_classes = np.append(classes[neighbors], classes[pivot])
        classes[np.isin(classes, linked_classes, kind="table")] = linked_classes.min()
    return classes


def _sample_pivots(items: Sequence) -> Sequence:
    return items[:: max(-(-len(items) // NUM_PIVOTS), 1)]


def _minority_class_mask(classes: np.ndarray, is_pending: np.ndarray) -> np.ndarray:
    return classes != np.bincount(classes, is_pending).argmax()
