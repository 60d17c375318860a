"""Test numeric kernels against brute-force reference implementations."""

import numpy as np
import pytest
from shelfcast.kernels.forest import LEAF, Forest, TreeNodes


def fit_brute_force_tree(x, residuals, max_leaves, min_leaf_rows, max_depth, l2):
    """Grow a tree leaf-wise using exhaustive split search and return each row's leaf value."""

    def score_leaf(mask):
        return residuals[mask].sum() ** 2 / (mask.sum() + l2)

    leaves = [(0, np.ones(len(x), bool))]
    while len(leaves) < max_leaves:
        candidate_splits = [
            (
                score_leaf(left_mask)
                + score_leaf(mask & ~left_mask)
                - score_leaf(mask),
                leaf_index,
                left_mask,
            )
            for leaf_index, (depth, mask) in enumerate(leaves)
            for column in x.T
            for left_mask in (
                mask & (column <= threshold) for threshold in np.unique(column)
            )
            if depth < max_depth
            and min_leaf_rows <= left_mask.sum() <= mask.sum() - min_leaf_rows
        ]
        gain, leaf_index, left_mask = max(
            candidate_splits, key=lambda split: split[0], default=(0, 0, None)
        )
        if gain <= 0:
            break
        depth, mask = leaves.pop(leaf_index)
        leaves += [(depth + 1, left_mask), (depth + 1, mask & ~left_mask)]
    return sum(mask * residuals[mask].sum() / (mask.sum() + l2) for _, mask in leaves)


def test_rejects_tree_with_missing_child():
    nodes = TreeNodes(
        *map(np.array, ([0, 0], [1, 2], [0, LEAF], [1.0, 0.0], [0.0, 1.0]))
    )
    with pytest.raises(ValueError, match="children"):
        Forest.of(0.0, nodes)
