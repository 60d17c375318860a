"""Vectorized inference for regression tree ensembles."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

LEAF = -1
LEVELS_PER_CHECK = 3


class TreeNodes(NamedTuple):
    """Nodes as parallel arrays, numbered as in the model store; ``feature`` is a column index."""

    tree: np.ndarray
    node: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray


@dataclass(frozen=True)
class Forest:
    """The trees of one or more models, with every right child stored next to its left sibling."""

    base: np.ndarray
    first_tree: np.ndarray
    roots: np.ndarray
    left: np.ndarray
    nodes: TreeNodes

    @classmethod
    def of(
        cls, base_scores, nodes: TreeNodes, model_ids: np.ndarray | None = None
    ) -> "Forest":
        """Build a forest from ``nodes``; ``model_ids`` maps each to an index of ``base_scores``."""
        base_scores = np.atleast_1d(base_scores)
        model_ids = np.zeros(len(nodes.node), int) if model_ids is None else model_ids
        order = np.lexsort((nodes.node, nodes.tree, model_ids))
        nodes = TreeNodes(*(column[order] for column in nodes))
        node_ids = nodes.node.astype(np.int64)
        roots = np.flatnonzero(node_ids == 1)
        node_keys = (np.cumsum(node_ids == 1) << 33) + node_ids
        left = np.searchsorted(node_keys, node_keys + node_ids)
        n_children = np.searchsorted(node_keys, node_keys + node_ids + 2) - left
        if np.any(n_children[nodes.feature != LEAF] != 2):
            raise ValueError("A stored tree has a split without both of its children")
        first_tree = np.searchsorted(
            model_ids[order][roots], np.arange(len(base_scores) + 1)
        )
        # Leaves point to themselves, so traversal can advance several levels between leaf checks.
        leaves = np.flatnonzero(nodes.feature == LEAF)
        left[leaves], nodes.threshold[leaves] = leaves, np.inf
        return cls(
            base_scores,
            first_tree,
            roots,
            left,
            nodes._replace(feature=nodes.feature.astype(int)),
        )

    def descend(
        self, x: np.ndarray, rows: np.ndarray, start_nodes: np.ndarray
    ) -> np.ndarray:
        """Return the leaf index that each of ``rows`` reaches from its entry in ``start_nodes``."""
        feature = self.nodes.feature
        threshold = self.nodes.threshold
        flat_x, row_offsets = x.ravel(), rows * x.shape[1]
        leaves = start_nodes.copy()
        active = np.arange(len(start_nodes))
        current = start_nodes
        while active.size:
            for _ in range(LEVELS_PER_CHECK):
                current = self.left[current] + (
                    flat_x[row_offsets + feature[current]] > threshold[current]
                )
            leaves[active] = current
            non_leaf = np.flatnonzero(feature[current] != LEAF)
            active = active[non_leaf]
            current = current[non_leaf]
            row_offsets = row_offsets[non_leaf]
        return leaves

    def predict(self, x: np.ndarray, model_ids: np.ndarray | None = None) -> np.ndarray:
        """Score each row of ``x`` with the model selected by ``model_ids``."""
        model_ids = np.zeros(len(x), int) if model_ids is None else model_ids
        n_trees = np.diff(self.first_tree)[model_ids]
        rows = np.repeat(np.arange(len(x)), n_trees)
        trees = (
            np.arange(len(rows))
            + (self.first_tree[model_ids + 1] - np.cumsum(n_trees))[rows]
        )
        leaves = self.descend(x, rows, self.roots[trees])
        return self.base[model_ids] + np.bincount(
            rows, self.nodes.value[leaves], len(x)
        )
