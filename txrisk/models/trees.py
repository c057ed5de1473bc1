"""Flat array representation of a tree ensemble."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from txrisk.functions.sql import literal

LEAF = -1


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """Node arrays for all trees. A row goes ``left`` when its ``feature`` is below ``split``."""

    roots: np.ndarray
    feature: np.ndarray
    split: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    @classmethod
    def from_nodes(cls, nodes: pa.Table, feature_ids: Sequence[int]) -> "TreeEnsemble":
        """Build an ensemble from a node table; ``feature_ids`` must be sorted."""
        nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
        columns = {name: nodes[name].to_numpy() for name in nodes.column_names}
        tree_indices = np.unique(columns["tree_no"], return_inverse=True)[1]
        tree_offsets = tree_indices * (columns["node_no"].max(initial=0) + 1)
        node_keys = tree_offsets + columns["node_no"]
        is_leaf = columns["feature_no"] < 0

        def lookup_indices(keys: np.ndarray, sorted_keys: Sequence[int]) -> np.ndarray:
            return np.where(is_leaf, LEAF, np.searchsorted(sorted_keys, keys))

        return cls(
            roots=np.flatnonzero(columns["node_no"] == 0),
            feature=lookup_indices(columns["feature_no"], feature_ids),
            split=columns["split_value"],
            left=lookup_indices(tree_offsets + columns["left_no"], node_keys),
            right=lookup_indices(tree_offsets + columns["right_no"], node_keys),
            value=columns["leaf_value"],
            cover=columns["cover"],
        )

    def tested_features(self) -> list[int]:
        """Return the indices of the features used in at least one split."""
        return np.unique(self.feature[self.feature != LEAF]).tolist()

    def leaf_expression(self, node: int, feature_cols: Sequence[str]) -> str:
        """Build a nested SQL ``IF`` expression that evaluates the subtree rooted at ``node``."""
        if self.feature[node] == LEAF:
            return literal(self.value[node])
        left, right = (
            self.leaf_expression(children[node], feature_cols)
            for children in (self.left, self.right)
        )
        return f"IF({feature_cols[self.feature[node]]} < {literal(self.split[node])}, {left}, {right})"

    def expected_sum(self) -> float:
        """Return the sum of each tree's mean leaf value, weighted by training cover."""
        root_cover = np.repeat(
            self.cover[self.roots], np.diff([*self.roots, len(self.cover)])
        )
        return float((self.value * self.cover / root_cover)[self.feature == LEAF].sum())
