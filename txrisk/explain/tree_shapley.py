"""Exact path-dependent TreeSHAP values of a tree ensemble for one batch of rows.

The value function follows Lundberg, Erion and Lee (arXiv:1802.03888): a known feature follows the
row's branch and an unknown one takes the cover-weighted average of both children. A leaf with
value v then contributes to each feature i on its path

    v * (o_i - z_i) * integral from 0 to 1 of the product over j != i of (z_j + (o_j - z_j) t) dt

where z_j is the fraction of cover that satisfies the path's splits on feature j, and o_j is 1 if
the row satisfies them all and 0 otherwise. The integrand is a polynomial, so Gauss-Legendre
quadrature is exact. It depends on a row only through the o values, which are encoded as a bitmask,
so it is evaluated once per bitmask.
"""

from functools import cache

import numpy as np

from txrisk.models.trees import LEAF, TreeEnsemble


def compute_shapley_values(
    trees: TreeEnsemble, feature_matrix: np.ndarray
) -> np.ndarray:
    """Return the Shapley values of the ensemble's summed leaf outputs, per row and feature."""
    columns = np.ascontiguousarray(feature_matrix.T)
    shap_values = np.zeros_like(columns)

    # A path maps each of its features to its cover fraction z. Bit j of a row's bitmask is set once
    # the row fails a split on the path's j-th feature. Each node receives the distinct bitmasks and
    # every row's index into them, so rows never need to be sorted.
    root_state = np.zeros(1, np.int64), np.zeros(len(feature_matrix), np.intp)
    stack = [
        (root, {}, *root_state) for root in trees.roots if trees.feature[root] != LEAF
    ]
    while stack:
        node, path, bitmasks, mask_indices = stack.pop()
        feature = trees.feature[node]
        feature_bit = 1 << (list(path).index(feature) if feature in path else len(path))
        # A branch key encodes a row's bitmask index and the direction it takes at this node.
        branch_keys = 2 * mask_indices + (columns[feature] < trees.split[node])
        key_present = np.zeros(2 * len(bitmasks), bool)
        key_present[branch_keys] = True
        distinct_keys = np.flatnonzero(key_present)
        parent_masks = bitmasks[distinct_keys >> 1]
        goes_left = distinct_keys & 1

        leaf_contributions = []
        for child, fails_split in (
            (trees.left[node], 1 - goes_left),
            (trees.right[node], goes_left),
        ):
            # If no training row reached this node, weight both children equally.
            cover_fraction = (
                trees.cover[child] / trees.cover[node] if trees.cover[node] else 0.5
            )
            child_path = {**path, feature: path.get(feature, 1.0) * cover_fraction}
            child_masks = parent_masks | (fails_split * feature_bit)
            if trees.feature[child] != LEAF:
                mask_index_by_key = np.zeros(len(key_present), np.intp)
                distinct_masks, mask_index_by_key[distinct_keys] = np.unique(
                    child_masks, return_inverse=True
                )
                stack.append(
                    (
                        child,
                        child_path,
                        distinct_masks,
                        mask_index_by_key.take(branch_keys),
                    )
                )
            elif trees.value[child]:
                cover_fractions = np.fromiter(child_path.values(), float)
                leaf_contributions.append(
                    trees.value[child] * _path_weights(cover_fractions, child_masks)
                )
        if leaf_contributions:
            # Sibling leaves have the same path features, so both are accumulated in one step.
            lookup_table = np.zeros((len(child_path), len(key_present)))
            lookup_table[:, distinct_keys] = sum(leaf_contributions)
            for path_feature, contribution_by_key in zip(
                child_path, lookup_table, strict=True
            ):
                shap_values[path_feature] += contribution_by_key.take(branch_keys)
    return shap_values.T


def _path_weights(cover_fractions: np.ndarray, bitmasks: np.ndarray) -> np.ndarray:
    """Return the fraction of a leaf's value attributed to each path feature under each bitmask."""
    points, weights = _gauss_legendre_quadrature((len(cover_fractions) + 1) // 2)
    fails_split = (bitmasks >> np.arange(len(cover_fractions))[:, None]) & 1
    fail_factors = np.outer(cover_fractions, 1 - points)
    pass_factors = fail_factors + points
    factors = np.stack([pass_factors, fail_factors], axis=1).reshape(-1, len(points))
    products = factors.take(
        2 * np.arange(len(cover_fractions))[:, None] + fails_split, axis=0
    ).prod(axis=0)
    # Divide out each feature's own factor. For a failed split z cancels, so z = 0 is safe.
    pass_weights = (
        (1 - cover_fractions[:, None]) * weights / pass_factors
    ) @ products.T
    return np.where(fails_split, products @ (weights / (points - 1)), pass_weights)


@cache
def _gauss_legendre_quadrature(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the Gauss-Legendre quadrature points and weights on the interval [0, 1]."""
    points, weights = np.polynomial.legendre.leggauss(size)
    return (points + 1) / 2, weights / 2
