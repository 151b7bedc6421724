"""Linear-time, non-recursive suffix array construction by grouping on Lyndon prefixes (Baier, 2016).

A group's id is its start index in the suffix array, so ids sort in the same order as the groups.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np

from riskframe.llm.batches import run_start_mask, iter_runs


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix start indices in lexicographic order. A suffix sorts before any suffix it is a prefix of."""
    return np.array(_induce_suffix_order(*compute_lyndon_groups(symbols)), np.int64)


def compute_lyndon_groups(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """Return each suffix's group id (by longest Lyndon prefix) and its previous smaller suffix, or -1 if none.

    Suffixes are initially grouped by first symbol, and groups are processed in descending order. A group's prefix is
    final by the time it is processed. It extends the prefixes of its members' previous smaller suffixes, which move
    to a new group just above their old one. The more times a prefix is extended, the higher its new group.
    """
    order = np.argsort(symbols, kind="stable")
    initial_ids = np.empty(len(order), np.int64)
    initial_ids[order] = np.maximum.accumulate(
        np.arange(len(order)) * run_start_mask(symbols[order])
    )
    group_ids = initial_ids.tolist()
    sizes = np.bincount(initial_ids, minlength=len(order)).tolist()
    sorted_by_symbol = order.tolist()
    # Member lists may contain stale entries for suffixes that have since moved to a higher group.
    members: list[list[int] | None] = [None] * len(order)
    for start, stop in iter_runs(symbols[order]):
        members[start] = sorted_by_symbol[start:stop]
    prev_smaller = [-1] * len(order)

    def move_to_new_group(suffixes: list[int], old_group: int) -> None:
        sizes[old_group] -= len(suffixes)
        new_group = old_group + sizes[old_group]
        sizes[new_group], members[new_group] = len(suffixes), suffixes
        for suffix in suffixes:
            group_ids[suffix] = new_group

    for group in reversed(range(len(order))):
        parents = []
        for suffix in members.pop() or ():
            if group_ids[suffix] == group:
                parent = suffix - 1
                while parent >= 0 and group_ids[parent] >= group:
                    parent = prev_smaller[parent]
                prev_smaller[suffix] = parent
                if parent >= 0:
                    parents.append(parent)
        if len(parents) == 1:
            move_to_new_group(parents, group_ids[parents[0]])
        elif parents:
            parent_buckets = defaultdict(list)
            for parent, n_children in Counter(parents).items():
                parent_buckets[n_children, group_ids[parent]].append(parent)
            for n_children, old_group in sorted(parent_buckets, reverse=True):
                move_to_new_group(parent_buckets[n_children, old_group], old_group)
    return group_ids, prev_smaller


def _induce_suffix_order(group_ids: list[int], prev_smaller: list[int]) -> list[int]:
    """Sort the suffixes within each group by what follows their shared prefix.

    All prefixes that end immediately before a given suffix lie on one chain of previous-smaller pointers. Scanning
    the suffixes in sorted order, starting from the empty suffix, therefore visits each group's members in order.
    """
    size = len(group_ids)
    order = [size] * (size + 1)
    next_slot = list(range(1, size + 1))
    is_placed = [False] * size + [True]
    for next_suffix in order:
        suffix = next_suffix - 1
        while not is_placed[suffix]:
            group = group_ids[suffix]
            order[next_slot[group]], is_placed[suffix] = suffix, True
            next_slot[group] += 1
            suffix = prev_smaller[suffix]
    return order[1:]
