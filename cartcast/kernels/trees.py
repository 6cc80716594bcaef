"""Vectorized decision tree inference. Batches hold one array per feature, with nulls encoded as NaN."""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Split(NamedTuple):
    """An internal tree node. Leaves are plain floats.

    `left_share` is the fraction of this node's training rows sent to the left child.
    """

    feature: int
    threshold: float
    null_left: bool
    left_share: float
    left: "Split | float"
    right: "Split | float"


def to_feature_matrix(rows: pa.Array, n_features: int) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix of shape (n_features, n_rows)."""
    flat = rows.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(flat.reshape(len(rows), n_features).T)


def sparse_to_feature_matrix(
    indices: pa.Array, values: pa.Array, selected: Sequence[int]
) -> np.ndarray:
    """Convert sparse vectors to a dense matrix with one row per feature index in `selected` (sorted ascending)."""
    flat_indices = indices.flatten().to_numpy()
    rows = np.repeat(np.arange(len(indices)), indices.value_lengths().to_numpy())
    mask = np.isin(flat_indices, selected)
    features = np.zeros((len(selected), len(indices)))
    features[np.searchsorted(selected, flat_indices[mask]), rows[mask]] = (
        values.flatten().to_numpy(zero_copy_only=False)[mask]
    )
    return features


def to_arrow_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to Arrow lists. This is the inverse of `to_feature_matrix`."""
    list_size, n_rows = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * list_size, matrix.T.ravel()
    )


def sum_feature_groups(
    matrix: np.ndarray, groups: Sequence[Sequence[int]]
) -> np.ndarray:
    """Sum the matrix rows for each group of feature indices, returning one row per group."""
    sums = np.zeros((len(groups), matrix.shape[1]))
    for total, feature_indices in zip(sums, groups, strict=True):
        for feature_idx in feature_indices:
            total += matrix[feature_idx]
    return sums


def _goes_left(node: Split, values: np.ndarray) -> np.ndarray:
    return ~(values > node.threshold) if node.null_left else values <= node.threshold


def _leaf_values(tree: Split | float, features: np.ndarray) -> np.ndarray:
    """Return the leaf value for each row.

    A node evaluates only the rows that reach it, so the cost per row is proportional to its path length.
    """
    values = np.empty(features.shape[1])
    stack = [(tree, np.arange(len(values)))]
    while stack:
        node, rows = stack.pop()
        if isinstance(node, float):
            values[rows] = node
        elif len(rows):
            left_mask = _goes_left(node, features[node.feature].take(rows))
            stack += [
                (node.left, rows.compress(left_mask)),
                (node.right, rows.compress(~left_mask)),
            ]
    return values


def predict_margins(
    trees: Sequence[Split | float], intercept: float, features: np.ndarray
) -> np.ndarray:
    """Predict each row's margin using the full ensemble."""
    return sum(
        (_leaf_values(tree, features) for tree in trees),
        np.full(features.shape[1], intercept),
    )


def predict_staged_margins(
    trees: Sequence[Split | float],
    intercept: float,
    features: np.ndarray,
    tree_counts: Sequence[int],
) -> np.ndarray:
    """Predict each row's margin at every ensemble size in `tree_counts`, which must be ascending."""
    margin = np.full(features.shape[1], intercept)
    staged_margins = []
    for start, end in pairwise([0, *tree_counts]):
        margin = sum(
            (_leaf_values(tree, features) for tree in trees[start:end]), margin
        )
        staged_margins.append(margin)
    return np.array(staged_margins)


def expected_value(node: Split | float) -> float:
    """Return a tree's mean leaf value over its training rows."""
    if isinstance(node, float):
        return node
    return node.left_share * expected_value(node.left) + (
        1 - node.left_share
    ) * expected_value(node.right)


def _depth(node: Split | float) -> int:
    return (
        0 if isinstance(node, float) else 1 + max(_depth(node.left), _depth(node.right))
    )


def _iter_leaf_paths(
    node: Split | float, features: np.ndarray, path: dict
) -> Iterator[tuple[float, dict]]:
    """Yield each leaf value with its decision path.

    The path maps each split feature to the fraction of training rows that satisfy its conditions (the
    cover) and a mask of the batch rows that do.
    """
    if isinstance(node, float):
        yield node, path
        return
    cover, mask = path.get(node.feature, (1.0, True))
    left_mask = _goes_left(node, features[node.feature])
    yield from _iter_leaf_paths(
        node.left,
        features,
        path | {node.feature: (cover * node.left_share, mask & left_mask)},
    )
    yield from _iter_leaf_paths(
        node.right,
        features,
        path | {node.feature: (cover * (1 - node.left_share), mask & ~left_mask)},
    )


def _decision_patterns(masks: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the decision patterns, one per column, and each row's pattern index.

    The number of patterns never exceeds the number of rows.
    """
    n_masks, n_rows = len(masks), len(masks[0])
    if 2**n_masks > n_rows:
        return np.array(masks), np.arange(n_rows)
    all_patterns = (np.arange(2**n_masks) >> np.arange(n_masks)[:, None]) & 1
    return all_patterns, sum(
        mask.astype(np.intp) << bit for bit, mask in enumerate(masks)
    )


def shapley_values(trees: Sequence[Split | float], features: np.ndarray) -> np.ndarray:
    """Compute exact path-dependent Shapley values (Lundberg et al., 2020), shaped like `features`.

    A leaf contributes its value times one factor per feature on its path. For a known feature, the
    factor indicates whether the row satisfies the split conditions; otherwise it is the fraction of
    training rows that do. In this product game, a feature's Shapley value is the change in its factor
    times the integral of the product of the other factors as all move from unknown to known together
    (Owen, 1972). The integrand is a low-degree polynomial, so Gauss-Legendre quadrature is exact.
    Contributions are computed once per decision pattern and then looked up for each row.
    """
    values = np.zeros(features.shape)
    nodes, weights = np.polynomial.legendre.leggauss(
        max(map(_depth, trees), default=0) // 2 + 1
    )
    quadrature_points = (nodes[:, None, None] + 1) / 2
    weights = weights / 2
    for tree in trees:
        for leaf_value, path in _iter_leaf_paths(tree, features, {}):
            if not path:
                continue
            covers = np.array([cover for cover, _ in path.values()])[:, None]
            patterns, pattern_indices = _decision_patterns(
                [mask for _, mask in path.values()]
            )
            delta = patterns - covers
            factors = covers + quadrature_points * delta
            other_factors = factors.prod(axis=1, keepdims=True) / factors
            contributions = (
                leaf_value * delta * np.einsum("q,qfp->fp", weights, other_factors)
            )
            for feature_idx, lookup_table in zip(path, contributions, strict=True):
                values[feature_idx] += lookup_table[pattern_indices]
    return values
