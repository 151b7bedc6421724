"""Vectorized prediction and Shapley values for array-backed decision trees, run per batch inside a Spark task.

A batch is a matrix with one row per feature and one column per applicant. Categorical features are encoded
as category indices.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A split sends inputs above `threshold` to the right child. The input is the feature value or, if `category`
# is non-negative, the one-hot indicator for that category. Both children of a leaf point to the leaf itself.
NODE_DTYPE = np.dtype(
    [
        ("feature", "i4"),
        ("category", "i4"),
        ("threshold", "f8"),
        ("children", "i4", 2),
        ("value", "f8"),
        ("cover", "f8"),
        ("gain", "f4"),
        ("depth", "i4"),
    ]
)

# Gauss-Legendre points and weights on [-1, 1], keyed by the number of points.
_QUADRATURE_RULES = {
    count: np.polynomial.legendre.leggauss(count) for count in range(1, 33)
}
# Paths with more inputs than this have too many bit patterns to precompute a full lookup table.
_MAX_TABULATED_INPUTS = 8
_MAX_LOOKUP_TABLES = 10_000


def is_leaf(tree: np.ndarray) -> np.ndarray:
    return tree["children"][:, 0] == np.arange(len(tree))


def _goes_right(values: np.ndarray, category: int, threshold: float) -> np.ndarray:
    if category < 0:
        return values > values.dtype.type(threshold)
    return (
        values == category
        if 0 <= threshold < 1
        else np.full(len(values), threshold < 0)
    )


def predict_leaf_indices(tree: np.ndarray, batch: np.ndarray) -> np.ndarray:
    """Return the index of the leaf that each applicant reaches.

    Every split is evaluated on the whole batch. This reads memory sequentially, which is several times faster
    than traversing the tree separately for each applicant.
    """
    splits = tree[["feature", "category", "threshold"]].tolist()
    children = tree["children"].tolist()
    index_type = np.min_scalar_type(len(tree)).type

    def find_leaves(index: int) -> np.ndarray:
        if children[index][0] == index:
            return index_type(index)
        feature, category, threshold = splits[index]
        left, right = map(find_leaves, children[index])
        # Branchless equivalent of np.where(goes_right, right, left).
        return left ^ (left ^ right) * _goes_right(
            batch[feature], category, threshold
        ).view(np.uint8)

    return np.full(batch.shape[1], find_leaves(0), np.intp)


def output(tree: np.ndarray, batch: np.ndarray) -> np.ndarray:
    return tree["value"].take(predict_leaf_indices(tree, batch))


def compute_expected_value(tree: np.ndarray) -> float:
    """Return the tree's mean output over its training data, weighting each leaf by its cover."""
    leaves = tree[is_leaf(tree)]
    return float(leaves["value"] @ leaves["cover"] / tree["cover"][0])


def add_shapley_values(
    tree: np.ndarray,
    batch: np.ndarray,
    values: dict[tuple[int, int], np.ndarray],
    cache: dict[tuple, np.ndarray],
) -> None:
    """Add the tree's exact Shapley values in place to `values`, which is keyed by (feature, category).

    A leaf's contribution depends only on which inputs would route an applicant off the path to that leaf.
    These inputs are tracked as a bitmask, so contributions are computed once per bit pattern rather than per
    applicant. `cache` stores the lookup tables for later batches in the same task.
    """
    stack = [
        (
            0,
            {},
            np.zeros(
                batch.shape[1],
                np.min_scalar_type(2 ** min(int(tree["depth"].max()), 63) - 1),
            ),
        )
    ]
    while stack:
        index, fractions, bitmask = stack.pop()
        feature, category, threshold, children, value, cover, *_ = tree[index].item()
        if children[0] != index:
            input_key = feature, max(category, 0)
            goes_right = _goes_right(batch[feature], category, threshold)
            for child, is_off_path in zip(children, (goes_right, ~goes_right)):
                child_fractions = {
                    **fractions,
                    input_key: fractions.get(input_key, 1.0)
                    * tree["cover"][child]
                    / cover,
                }
                bit = bitmask.dtype.type(1 << list(child_fractions).index(input_key))
                stack.append(
                    (child, child_fractions, bitmask | is_off_path.view(np.uint8) * bit)
                )
        elif fractions:
            table, columns = _get_leaf_shapley_table(
                value, tuple(fractions.values()), bitmask.astype(np.intp), cache
            )
            for input_key, contributions in zip(fractions, table):
                values[input_key] += contributions.take(columns, mode="wrap")


def _get_leaf_shapley_table(
    leaf_value: float,
    cover_fractions: tuple[float, ...],
    patterns: np.ndarray,
    cache: dict[tuple, np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return a leaf's Shapley lookup table (one row per path input) and each applicant's column index in it."""
    if len(cover_fractions) > _MAX_TABULATED_INPUTS:
        unique_patterns, columns = np.unique_inverse(patterns)
        return (
            leaf_value * _compute_path_shapley_values(cover_fractions, unique_patterns),
            columns,
        )
    table = cache.get((leaf_value, cover_fractions))
    if table is None:
        table = leaf_value * _compute_path_shapley_values(
            cover_fractions, np.arange(1 << len(cover_fractions))
        )
        if len(cache) < _MAX_LOOKUP_TABLES:
            cache[leaf_value, cover_fractions] = table
    return table, patterns


def _compute_path_shapley_values(
    cover_fractions: tuple[float, ...], patterns: np.ndarray
) -> np.ndarray:
    """Compute the Shapley values of a leaf with value 1, for each path input and bit pattern.

    An input scales the leaf by 1 or 0 when it is in the coalition and by its cover fraction otherwise. In
    such a product game, a Shapley value is an integral over the probability that the other inputs are in the
    coalition (Owen, 1972). The integrand is a polynomial, so Gauss-Legendre quadrature is exact.
    """
    absent_factors = np.array(cover_fractions)[:, None]
    present_factors = 1 - (patterns >> np.arange(len(cover_fractions))[:, None] & 1)
    points, weights = _QUADRATURE_RULES[(len(cover_fractions) + 1) // 2]
    factors = absent_factors + (points[:, None, None] + 1) / 2 * (
        present_factors - absent_factors
    )
    product_of_others = factors.prod(axis=1, keepdims=True) / factors
    return (present_factors - absent_factors) * (
        product_of_others * (weights[:, None, None] / 2)
    ).sum(axis=0)
