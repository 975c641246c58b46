"""Histogram-based training of many regression trees at once, one level per pass over the data.

Input rows are matrices of bin indices. A ``Grove`` holds the partially grown trees and creates a
``SplitRequest`` for its open nodes (those awaiting a split). Each task computes histograms of its
own rows, and the summed histograms determine the splits. For 0/1 labels, minimising variance also
minimises Gini impurity, so random forests and boosting share this implementation.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

# Number of (tree, row) pairs processed per batch.
_WORK_SIZE = 1 << 16
# Histogram bins per batch when a single task grows a whole tree. Each bin takes 16 bytes.
_BINS_AT_ONCE = 1 << 21
# Variance reductions below this threshold are floating-point noise.
_MIN_GAIN = 1e-14
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])

# Maps tree indices to matrices of weights and targets, with one entry per (tree, row) pair.
Sample = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def hash_with_salts(keys: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Return a matrix of independent SplitMix64 hashes, one per (key, salt) pair."""
    increments = (salts.astype(np.uint64) + 1) * np.uint64(0x9E3779B97F4A7C15)
    mixed = keys.astype(np.uint64)[:, None] + increments
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def bootstrap_counts(tree_keys: np.ndarray, row_keys: np.ndarray) -> np.ndarray:
    """Return Poisson(1) bootstrap counts per tree and row, deterministic across passes."""
    hashes = hash_with_salts(tree_keys, row_keys)
    counts = np.zeros(hashes.shape, dtype=np.uint8)
    for threshold in (_POISSON_CDF * 2.0**64).astype(np.uint64):
        counts += hashes > threshold
    return counts


def _as_histograms(sums: np.ndarray, n_bins: int) -> np.ndarray:
    return np.stack([sums.real, sums.imag]).reshape(2, -1, n_bins)


class Bins(NamedTuple):
    """Bins indexed consecutively across all columns. Each bin is also a candidate split.

    A split's left branch covers the bins of its ``column`` from ``lowest`` through the split bin:
    all numeric values up to a threshold, or a single category. ``feature`` is the feature vector
    index it tests. Values with no such index share a bin whose feature is the sentinel
    ``n_features``, which is never used as a split.
    """

    column: np.ndarray
    lowest: np.ndarray
    feature: np.ndarray
    n_features: int

    def branches(
        self, codes: np.ndarray, rows: np.ndarray, splits: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Return each row's branch index within a level: ``2 * node``, plus 1 if it goes right."""
        split = splits.take(nodes)
        code = codes.take(rows * codes.shape[1] + self.column.take(split))
        return 2 * nodes + ((code > split) | (code < self.lowest.take(split)))


class Level(NamedTuple):
    """The splits at one depth. Each branch has a mean target and a child index (-1 for a leaf)."""

    splits: np.ndarray
    means: np.ndarray
    children: np.ndarray


class SplitRequest(NamedTuple):
    """Open nodes to split, ordered by tree, with the ``paths`` to them from the ``roots``."""

    bins: Bins
    roots: np.ndarray
    paths: list[tuple[np.ndarray, np.ndarray]]
    trees: np.ndarray
    keys: np.ndarray
    n_drawn: np.ndarray

    def histograms(self, codes: np.ndarray, sample: Sample) -> np.ndarray:
        """Sum the weights and the weighted targets per node and bin."""
        n_rows, n_bins = len(codes), len(self.bins.column)
        columns = np.ascontiguousarray(codes.T, dtype=np.intp)
        # Pack both sums into a complex number so that a single indexed add updates them together.
        sums = np.zeros(len(self.trees) * n_bins, dtype=complex)
        batch_size = max(1, _WORK_SIZE // n_rows)
        for start in range(0, len(self.roots), batch_size):
            weights, targets = sample(self.roots[start : start + batch_size])
            pairs = np.flatnonzero(weights)
            values = weights.take(pairs) * (1 + 1j * targets.take(pairs))
            nodes, rows = np.divmod(pairs + start * n_rows, n_rows)
            for splits, children in self.paths:
                nodes = children.take(self.bins.branches(codes, rows, splits, nodes))
                if nodes.min(initial=0) < 0:
                    active = np.flatnonzero(nodes >= 0)
                    nodes = nodes[active]
                    rows = rows[active]
                    values = values[active]
            offsets = nodes * n_bins
            for column in columns:
                np.add.at(sums, offsets + column.take(rows), values)
        return _as_histograms(sums, n_bins)

    def choose(
        self, histograms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's best split, its branch means, and whether it exceeds ``_MIN_GAIN``."""
        batch_size = max(1, _WORK_SIZE // len(self.bins.column))
        results = []
        for start in range(0, len(self.trees), batch_size):
            nodes = slice(start, start + batch_size)
            batch = self._replace(keys=self.keys[nodes], n_drawn=self.n_drawn[nodes])
            results.append(batch._choose_at_once(histograms[:, nodes]))
        return tuple(map(np.concatenate, zip(*results, strict=True)))

    def _choose_at_once(
        self, histograms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        bins = self.bins
        cumulative = np.cumsum(histograms, axis=2)
        left_weight, left_sum = cumulative - (cumulative - histograms).take(
            bins.lowest, axis=2
        )
        weight, total = cumulative[:, :, np.count_nonzero(bins.column == 0) - 1, None]
        scale = left_weight * (weight - left_weight) * weight**2
        gains = (left_sum * weight - total * left_weight) ** 2 / np.maximum(scale, 1)
        gains *= (scale > 0) & self._drawn_features().take(bins.feature, axis=1)

        splits = gains.argmax(axis=1)[:, None]
        gain, left_weight, left_sum = (
            np.take_along_axis(values, splits, axis=1)
            for values in (gains, left_weight, left_sum)
        )
        is_split = gain > _MIN_GAIN
        weights = np.where(
            is_split, np.hstack([left_weight, weight - left_weight]), weight
        )
        totals = np.where(is_split, np.hstack([left_sum, total - left_sum]), total)
        # The weight is zero only for a root with an empty bootstrap sample.
        means = np.where(weights > 0, totals / np.maximum(weights, 1), 0.5)
        return splits.ravel().astype(np.int32), means.ravel(), is_split.repeat(2)

    def _drawn_features(self) -> np.ndarray:
        n_features = self.bins.n_features
        feature_mask = np.zeros((len(self.keys), n_features + 1), dtype=bool)
        feature_mask[self.n_drawn >= n_features, :-1] = True
        subsampled_nodes = np.flatnonzero(
            (self.n_drawn > 0) & (self.n_drawn < n_features)
        )
        hashes = hash_with_salts(~self.keys[subsampled_nodes], np.arange(n_features))
        cutoffs = np.take_along_axis(
            np.sort(hashes, axis=1), self.n_drawn[subsampled_nodes, None] - 1, axis=1
        )
        feature_mask[subsampled_nodes, :-1] = hashes <= cutoffs
        return feature_mask


class Grove:
    """Trees that share bins, each with its own max depth, features per split and random key.

    A node's feature sample depends only on its tree's key and its path. A tree is therefore
    independent of the trees trained alongside it, and truncating it at a given depth is equivalent
    to training it to that depth.
    """

    def __init__(
        self, bins: Bins, max_depths: np.ndarray, n_drawn: np.ndarray, keys: np.ndarray
    ):
        self.bins = bins
        self.levels: list[Level] = []
        self._open_branches: list[np.ndarray] = []
        self._max_depths = max_depths
        self._n_drawn = np.where(max_depths > 0, n_drawn, 0)
        self._open_trees = np.arange(len(keys))
        self._open_keys = keys

    @property
    def n_open(self) -> int:
        return len(self._open_trees)

    def only(self, tree: int) -> "Grove":
        """Return a ``Grove`` containing only the given tree. Call before growing any levels."""
        tree_slice = slice(tree, tree + 1)
        return Grove(
            self.bins,
            self._max_depths[tree_slice],
            self._n_drawn[tree_slice],
            self._open_keys[tree_slice],
        )

    def request(self, nodes: slice) -> SplitRequest:
        """Build a request for a slice of the open nodes, including only their ancestors' splits."""
        node_ids = np.arange(*nodes.indices(self.n_open))
        paths = []
        for level, open_branches in zip(
            self.levels[::-1], self._open_branches[::-1], strict=True
        ):
            parents, sides = np.divmod(open_branches[node_ids], 2)
            node_ids, parent_indices = np.unique(parents, return_inverse=True)
            children = np.full(2 * len(node_ids), -1)
            children[2 * parent_indices + sides] = np.arange(len(parent_indices))
            paths.insert(0, (level.splits[node_ids], children))
        return self._request(nodes, node_ids, paths)

    def _request(
        self, nodes: slice, roots: np.ndarray, paths: list[tuple]
    ) -> SplitRequest:
        trees = self._open_trees[nodes]
        keys = self._open_keys[nodes]
        return SplitRequest(self.bins, roots, paths, trees, keys, self._n_drawn[trees])

    def grow_on(
        self,
        codes: np.ndarray,
        weights: np.ndarray,
        targets: np.ndarray,
        is_pure: Callable[[np.ndarray], np.ndarray] | None = None,
    ) -> np.ndarray:
        """Train a single-tree ``Grove`` on all its rows and return each sampled row's leaf mean.

        Node assignments are cached between levels, whereas a ``SplitRequest`` traverses the tree
        from the root.
        """
        n_bins = len(self.bins.column)
        predictions = np.zeros(len(codes))
        rows = np.flatnonzero(weights)
        nodes = np.zeros_like(rows)
        values = weights.take(rows) * (1 + 1j * targets.take(rows))
        columns = codes.take(rows, axis=0).T.copy()
        batch_size = max(1, _BINS_AT_ONCE // n_bins)
        while self.n_open:
            results = []
            for start in range(0, self.n_open, batch_size):
                in_batch = (
                    slice(None)
                    if self.n_open <= batch_size
                    else nodes // batch_size == start // batch_size
                )
                sums = np.zeros(
                    min(batch_size, self.n_open - start) * n_bins, dtype=complex
                )
                offsets = (nodes[in_batch].astype(np.intp) - start) * n_bins
                for column in columns:
                    np.add.at(sums, offsets + column[in_batch], values[in_batch])
                request = self._request(
                    slice(start, start + batch_size), np.arange(1), []
                )
                results.append(request.choose(_as_histograms(sums, n_bins)))
            splits, means, is_split = map(np.concatenate, zip(*results, strict=True))
            self.add_level(
                splits, means, is_split & ~is_pure(means) if is_pure else is_split
            )
            branches = self.bins.branches(codes, rows, splits, nodes)
            nodes = self.levels[-1].children.astype(np.intp).take(branches)
            if nodes.min(initial=0) < 0:
                predictions[rows] = means.take(branches)
                active = np.flatnonzero(nodes >= 0)
                nodes = nodes.take(active)
                rows = rows.take(active)
                values = values.take(active)
                columns = columns.take(active, axis=1)
        return predictions

    def add_level(
        self, splits: np.ndarray, means: np.ndarray, can_split: np.ndarray
    ) -> None:
        """Record the splits of all open nodes, and open the branches that can be split further."""
        trees = self._open_trees.repeat(2)
        is_open = can_split & (self._max_depths[trees] > len(self.levels) + 1)
        children = np.where(is_open, np.cumsum(is_open) - 1, -1).astype(np.int32)
        self.levels.append(Level(splits, means, children))
        self._open_branches.append(np.flatnonzero(is_open).astype(np.int32))
        self._open_trees = trees[is_open]
        self._open_keys = hash_with_salts(self._open_keys, np.arange(2)).ravel()[
            is_open
        ]


def prune_redundant_splits(levels: Sequence[Level]) -> list[Level]:
    """Prune splits that do not change the predicted class, as in Spark ML.

    All branches of the last level are treated as leaves.
    """
    pruned = []
    keep_split = np.zeros(levels[-1].children.size + 1, dtype=bool)
    for level in reversed(levels):
        children = np.where(keep_split[level.children], level.children, -1)
        pruned.insert(0, level._replace(children=children))
        is_positive = level.means > 0.5
        has_child = children >= 0
        keep_split = np.append(
            (is_positive[::2] != is_positive[1::2]) | has_child[::2] | has_child[1::2],
            False,
        )
    return pruned


def select_trees(levels: Sequence[Level], trees: np.ndarray) -> list[Level]:
    """Select the given trees, reindexing them from 0 and dropping unreachable nodes."""
    selected, nodes = [], trees
    for level in levels:
        branches = (2 * nodes[:, None] + np.arange(2)).ravel()
        has_child = level.children[branches] >= 0
        children = np.where(has_child, np.cumsum(has_child) - 1, -1).astype(np.int32)
        selected.append(Level(level.splits[nodes], level.means[branches], children))
        nodes = level.children[branches[has_child]]
    return selected


def concat_trees(forests: Sequence[Sequence[Level]]) -> list[Level]:
    """Concatenate the trees of several forests, reindexing them consecutively."""
    merged = []
    for depth in range(max(map(len, forests))):
        levels = [forest[depth] for forest in forests if depth < len(forest)]
        splits, means, children = map(np.concatenate, zip(*levels, strict=True))
        children = np.where(children >= 0, np.cumsum(children >= 0) - 1, -1).astype(
            np.int32
        )
        merged.append(Level(splits, means, children))
    return merged


def predict(
    bins: Bins, levels: Sequence[Level], trees: np.ndarray, codes: np.ndarray
) -> np.ndarray:
    """Return the mean target of each row's leaf, as a matrix of shape (n_trees, n_rows)."""
    predictions = np.zeros(len(trees) * len(codes))
    pairs = np.arange(len(predictions))
    nodes = trees.repeat(len(codes))
    rows = np.tile(np.arange(len(codes)), len(trees))
    for level in levels:
        branches = bins.branches(codes, rows, level.splits, nodes)
        predictions[pairs] = level.means.take(branches)
        nodes = level.children.take(branches)
        active = np.flatnonzero(nodes >= 0)
        nodes = nodes[active]
        rows = rows[active]
        pairs = pairs[active]
    return predictions.reshape(len(trees), len(codes))
