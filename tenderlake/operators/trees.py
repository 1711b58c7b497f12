"""Histogram-based decision trees, grown level by level from binned rows.

A cell is one bin of one column. A histogram holds the row count, weight sum and target sum for each
open node and cell. These are integers, so sums are exact and a tree does not depend on how its rows
are partitioned. Split selection uses only the histograms.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple, Protocol

import numpy as np

LEAF = -1
# Sentinel cell value for an open node that is deferred, to be grown as a separate subtree.
OPEN_NODE = -2
# Maximum number of cells in one histogram, across all of its nodes.
HISTOGRAM_CELLS = 2_000_000
# Relative gains below this threshold are rounding noise.
_MIN_GAIN = 1e-12
# Up to this many splits, evaluating every split on all rows is faster than per-row traversal.
_FEW_SPLITS = 127
# Filter out rows that reached a leaf once per this many levels; doing so every level costs more.
_LEVELS_PER_PASS = 4
_ALL = slice(None)


class BinLayout:
    """Maps column bins to cells. Categorical splits are one-vs-rest; numeric use a threshold."""

    def __init__(self, widths: Sequence[int], categorical: Sequence[bool]):
        self.widths = list(widths)
        self.first_cells = np.cumsum(widths) - widths
        self.column = np.repeat(np.arange(len(widths)), widths)
        self.cells = len(self.column)
        self.is_category = np.array(categorical)[self.column]
        self._highest = np.arange(self.cells) - self.first_cells[self.column]
        self._lowest = self._highest * self.is_category
        # Each category counts as a separate input feature, as if one-hot encoded.
        self.input = np.cumsum(self.is_category | (self._highest == 0)) - 1
        self.inputs = int(self.input[-1]) + 1
        self.bin_type = np.min_scalar_type(-max(widths))
        self._bounds = np.array([self._lowest, self._highest], self.bin_type)

    def question(self, cell: int) -> tuple[int, np.ufunc, int]:
        """Return the split condition (column, comparison, bin) that sends rows to the right."""
        compare = np.not_equal if self.is_category[cell] else np.greater
        return int(self.column[cell]), compare, int(self._highest[cell])

    def beyond(self, bins: np.ndarray, cell: int) -> np.ndarray:
        """Return the `goes_right` mask for all rows at a single split."""
        column, compare, split_bin = self.question(cell)
        return compare(bins[:, column], split_bin)

    def places_of(self, feature_mask: np.ndarray) -> np.ndarray:
        """Return the `Histogram` indices of the features selected in each node's mask row."""
        node, features = np.nonzero(feature_mask)
        widths = np.bincount(self.input)
        ends = node * self.cells + widths.cumsum()[features]
        sizes = widths[features]
        return np.repeat(ends - sizes.cumsum(), sizes) + np.arange(sizes.sum())

    def goes_right(
        self,
        bins: np.ndarray,
        row_idx: np.ndarray,
        split_idx: np.ndarray,
        cells: np.ndarray | slice = _ALL,
    ) -> np.ndarray:
        """Return whether each row goes right at `cells[split_idx]`. Unseen categories go right."""
        row_bins = bins.ravel("F").take(
            row_idx + (self.column[cells] * len(bins)).take(split_idx)
        )
        lower, upper = self._bounds[:, cells]
        return (row_bins > upper.take(split_idx)) | (row_bins < lower.take(split_idx))


class Trees(NamedTuple):
    """Node arrays of numbered trees, roots first. Children are at offsets `skip` and `skip + 1`."""

    number: np.ndarray
    cell: np.ndarray
    skip: np.ndarray
    value: np.ndarray
    gain: np.ndarray

    @classmethod
    def of(cls, parts: Iterable["Trees"]) -> "Trees":
        """Concatenate the node arrays of all parts."""
        return cls(*map(np.concatenate, zip(*parts, strict=True)))

    @property
    def roots(self) -> np.ndarray:
        """The index of each tree's root, ordered by tree number."""
        return np.unique(self.number, return_index=True)[1]

    def voters(self) -> "Voters":
        """Prepare the trees for repeated batch scoring."""
        is_split = self.cell != LEAF
        are_small = np.bincount(self.number[is_split]).max(initial=0) <= _FEW_SPLITS
        return Voters(
            self.cell, self.skip * is_split, self.value, self.roots, are_small
        )

    def forks(self, layout: BinLayout) -> dict[int, tuple]:
        """Map each split node to its condition (`BinLayout.question`) and two child indices."""
        splits = np.flatnonzero(self.cell >= 0)
        return {
            node: (
                *layout.question(self.cell[node]),
                node + child_offset,
                node + child_offset + 1,
            )
            for node, child_offset in zip(
                splits.tolist(), self.skip[splits].tolist(), strict=True
            )
        }

    def grafted(self, subtrees: Mapping[int, "Trees"]) -> "Trees":
        """Return a copy with each deferred node replaced by its subtree."""
        cell = self.cell.copy()
        child_offset = self.skip.copy()
        gain = self.gain.copy()
        num_nodes = len(cell)
        for node, subtree in subtrees.items():
            cell[node], child_offset[node], gain[node] = (
                subtree.cell[0],
                num_nodes - node,
                subtree.gain[0],
            )
            num_nodes += len(subtree.cell) - 1
        descendants = (
            Trees(*(values[1:] for values in subtree)) for subtree in subtrees.values()
        )
        return Trees.of(
            [self._replace(cell=cell, skip=child_offset, gain=gain), *descendants]
        )

    def single(self, tree_id: int) -> "Trees":
        """Extract the nodes of a single tree."""
        node_idx = np.flatnonzero(self.number == tree_id)
        child_offset = node_idx.searchsorted(
            node_idx + self.skip[node_idx]
        ) - np.arange(len(node_idx))
        return Trees(*(values[node_idx] for values in self))._replace(
            skip=child_offset.astype(np.int32)
        )


class Voters(NamedTuple):
    """The parts of `Trees` needed for scoring. `skip` is 0 for leaves."""

    cell: np.ndarray
    skip: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    are_small: bool

    def add_votes(
        self, scores: np.ndarray, bins: np.ndarray, layout: BinLayout
    ) -> np.ndarray:
        """Return `scores` plus each row's leaf value from every tree."""
        find_leaves = (
            self._leaves_by_masks if self.are_small else self._leaves_by_descent
        )
        for root in self.roots:
            scores = scores + self.value.take(find_leaves(root, bins, layout))
        return scores

    def _leaves_by_descent(
        self, root: int, bins: np.ndarray, layout: BinLayout
    ) -> np.ndarray:
        active_nodes = row_nodes = np.full(len(bins), root)
        row_idx = np.arange(len(bins))
        while len(non_leaf_idx := np.flatnonzero(self.skip.take(active_nodes) > 0)):
            row_idx = row_idx.take(non_leaf_idx)
            active_nodes = active_nodes.take(non_leaf_idx)
            for _ in range(_LEVELS_PER_PASS):
                child_offset = self.skip.take(active_nodes)
                cells = self.cell.take(active_nodes).astype(int)
                active_nodes = active_nodes + (
                    child_offset
                    + (layout.goes_right(bins, row_idx, cells) & (child_offset > 0))
                )
            row_nodes[row_idx] = active_nodes
        return row_nodes

    def _leaves_by_masks(
        self, root: int, bins: np.ndarray, layout: BinLayout
    ) -> np.ndarray:
        leaf_idx = np.zeros(len(bins), np.uint8)
        leaves = []
        stack = [(root, np.ones(len(bins), bool))]
        while stack:
            node, row_mask = stack.pop()
            if self.cell[node] == LEAF:
                leaf_idx += row_mask.view(np.uint8) * len(leaves)
                leaves.append(node)
            else:
                left_child = node + self.skip[node]
                right_mask = row_mask & layout.beyond(bins, self.cell[node])
                stack += [
                    (left_child, row_mask ^ right_mask),
                    (left_child + 1, right_mask),
                ]
        return np.take(leaves, leaf_idx)


class LevelSplits(NamedTuple):
    """Per open node: split cell, child indices among the next open nodes, and smaller side."""

    cells: np.ndarray
    children: np.ndarray
    smaller: np.ndarray


class Histogram(NamedTuple):
    """Sparse histogram of non-empty cells, sorted by the index `node * layout.cells + cell`.

    `sums` has three rows: count, weight sum and target sum. `whole` has the same rows per node.
    """

    places: np.ndarray
    sums: np.ndarray
    whole: np.ndarray


class Frontier(Protocol):
    """The training rows assigned to the open nodes of the trees being grown."""

    def histogram(self, nodes: range, indices: np.ndarray | None) -> Histogram:
        """Build the histogram of `nodes`, renumbered from 0, restricted to `indices` if given."""

    def descend(self, splits: LevelSplits) -> "Frontier":
        """Return the next level's frontier, dropping rows that have reached a leaf."""


@dataclass(frozen=True)
class TreeParams:
    """Tree hyperparameters. Splits maximize the sum of `target_sum**2 / (weight + l2)`.

    With the positive-class weight as the target sum, the gain is the decrease in Gini impurity;
    with gradients and Hessians, it is the Newton decrease in loss. A leaf's value is
    `target_sum / (weight + l2)`.
    """

    max_depth: int | None
    min_leaf_rows: int
    max_leaves: int | None = None
    inputs_tried: int | None = None
    l2: float = 0.0
    # Whether target sums are positive-class weights, in which case pure nodes are not split.
    labels_only: bool = False
    # Open nodes with at most this many rows are deferred as `OPEN_NODE`.
    # Incompatible with `max_leaves`.
    bud_rows: int = 0

    def grow(
        self, frontier: Frontier, tree_ids: Sequence[int], layout: BinLayout, seed: int
    ) -> Trees:
        """Grow the trees together. `max_leaves` is supported only for a single tree."""
        return self._grow(
            frontier, tree_ids, mix(np.array(tree_ids, np.uint64), seed), layout
        )

    def branch(
        self,
        frontier: Frontier,
        tree_id: int,
        path: Sequence[int],
        layout: BinLayout,
        seed: int,
    ) -> Trees:
        """Grow the subtree `grow` would build at the deferred node at `path` (0 left, 1 right)."""
        node_seeds = reduce(mix, path, mix(np.array([tree_id], np.uint64), seed))
        subtree_params = replace(
            self, max_depth=self.max_depth and self.max_depth - len(path), bud_rows=0
        )
        return subtree_params._grow(frontier, [tree_id], node_seeds, layout)

    def _grow(
        self,
        frontier: Frontier,
        tree_ids: Sequence[int],
        node_seeds: np.ndarray,
        layout: BinLayout,
    ) -> Trees:
        node_tree_ids = np.array(tree_ids, np.int32)
        priority = np.full(len(tree_ids), np.inf)
        open_nodes = np.arange(len(node_tree_ids))
        value = None
        levels = []
        all_priorities = np.empty(0)
        is_deferred = [np.zeros(len(node_tree_ids), bool)]
        while len(node_tree_ids):
            cell = np.full(len(node_tree_ids), LEAF, np.int32)
            gain = np.zeros(len(node_tree_ids))
            side_sums = np.zeros((3, len(node_tree_ids), 2))
            batch_size = max(1, HISTOGRAM_CELLS // layout.cells)
            for start in range(0, len(open_nodes), batch_size):
                batch = open_nodes[start : start + batch_size]
                sampled_idx = self._tried(node_seeds[batch], layout)
                histogram = frontier.histogram(
                    range(start, start + len(batch)), sampled_idx
                )
                cell[batch], gain[batch], side_sums[:, batch] = self._splits(
                    histogram, layout
                )
            value = self._value(side_sums.sum(axis=2)) if value is None else value

            # Best-first growth orders splits by the minimum gain along their path from the root.
            priority = np.minimum(priority, gain)
            all_priorities = np.append(all_priorities, priority)
            split_nodes = np.flatnonzero(
                self._within_leaves(all_priorities)[-len(priority) :]
            )
            child_offset = np.zeros(len(node_tree_ids), np.int32)
            child_offset[split_nodes] = (
                len(node_tree_ids) - split_nodes + 2 * np.arange(len(split_nodes))
            )
            levels.append(Trees(node_tree_ids, cell, child_offset, value, gain))

            child_sums = side_sums[:, split_nodes].reshape(3, -1)
            is_open = (child_sums[0] >= 2 * self.min_leaf_rows) & (
                len(levels) != self.max_depth
            )
            if self.labels_only:
                is_open &= (child_sums[2] > 0) & (child_sums[2] < child_sums[1])
            is_deferred.append(is_open & (child_sums[0] <= self.bud_rows))
            is_open &= ~is_deferred[-1]
            child_idx = np.full((len(node_tree_ids), 2), LEAF)
            child_idx[split_nodes] = np.where(
                is_open, is_open.cumsum() - 1, LEAF
            ).reshape(-1, 2)
            if is_open.any():
                smaller_side = side_sums[0, open_nodes].argmin(axis=1)
                frontier = frontier.descend(
                    LevelSplits(cell[open_nodes], child_idx[open_nodes], smaller_side)
                )
            node_tree_ids = node_tree_ids[split_nodes].repeat(2)
            priority = priority[split_nodes].repeat(2)
            node_seeds = mix(node_seeds[split_nodes, None], np.arange(2)).ravel()
            open_nodes = np.flatnonzero(is_open)
            value = self._value(child_sums)

        trees = Trees.of(levels)
        is_split = self._within_leaves(all_priorities)
        cell = np.where(is_split, trees.cell, LEAF)
        cell[np.concatenate(is_deferred)] = OPEN_NODE
        return trees._replace(cell=cell, gain=trees.gain * is_split)

    def _tried(self, node_seeds: np.ndarray, layout: BinLayout) -> np.ndarray | None:
        """Return histogram indices of each node's sampled features, or None if all are used."""
        if not self.inputs_tried:
            return None
        random_keys = mix(node_seeds[:, None], 2 + np.arange(layout.inputs))
        return layout.places_of(
            random_keys <= np.sort(random_keys)[:, [self.inputs_tried - 1]]
        )

    def _splits(self, histogram: Histogram, layout: BinLayout) -> tuple:
        """Return each node's best split cell, its gain (0 if none), and the left and right sums."""
        indices, sums, node_sums = histogram
        node = indices // layout.cells
        num_nodes = node_sums.shape[1]
        cell = indices - node * layout.cells
        # The left side of a split accumulates from the first non-empty cell of its feature.
        starts = np.flatnonzero(
            np.diff(node * layout.inputs + layout.input[cell], prepend=-1) > 0
        )
        feature_start = starts.repeat(np.diff(starts, append=len(indices)))
        prefix_sums = np.cumulative_sum(sums, axis=1, include_initial=True)
        left_count = prefix_sums[0, 1:] - prefix_sums[0].take(feature_start)
        valid_idx = np.flatnonzero(
            np.minimum(left_count, node_sums[0][node] - left_count)
            >= self.min_leaf_rows
        )
        left_sums = prefix_sums.take(valid_idx + 1, axis=1) - prefix_sums.take(
            feature_start[valid_idx], axis=1
        )
        node, cell = node[valid_idx], cell[valid_idx]
        parent_score = self._merit(node_sums) * (1 + _MIN_GAIN)
        gains = (
            self._merit(left_sums)
            + self._merit(node_sums.take(node, axis=1) - left_sums)
            - parent_score[node]
        )

        best_cell = np.full(num_nodes, LEAF)
        best_gain = np.zeros(num_nodes)
        best_left_sums = np.zeros_like(node_sums)
        np.maximum.at(best_gain, node, gains)
        tied_idx = np.flatnonzero(gains == best_gain[node])
        best_idx = tied_idx[np.diff(node[tied_idx], prepend=-1) > 0]
        best_cell[node[best_idx]], best_left_sums[:, node[best_idx]] = (
            cell[best_idx],
            left_sums[:, best_idx],
        )
        return (
            best_cell,
            best_gain,
            np.stack([best_left_sums, node_sums - best_left_sums], axis=2),
        )

    def _value(self, sums: np.ndarray) -> np.ndarray:
        return sums[2] / np.maximum(sums[1] + self.l2, 1)

    def _merit(self, sums: np.ndarray) -> np.ndarray:
        return sums[2] * self._value(sums)

    def _within_leaves(self, priorities: np.ndarray) -> np.ndarray:
        is_split = priorities > 0
        if self.max_leaves:
            is_split[np.argsort(-priorities, kind="stable")[self.max_leaves - 1 :]] = (
                False
            )
        return is_split


def mix(keys: np.ndarray, salts: np.ndarray | int) -> np.ndarray:
    """Hash each key and salt to a deterministic pseudorandom 64-bit value using SplitMix64."""
    mixed = keys + (np.atleast_1d(salts).astype(np.uint64) + 1) * 0x9E3779B97F4A7C15
    mixed = (mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ mixed >> 27) * 0x94D049BB133111EB
    return mixed ^ mixed >> 31
