"""Regression tree split selection that maximizes the reduction in residual variance.

Cell histograms shortlist the features that could give a node's best split, and row-level sums make
the final choice. Features such as month and quarter often produce tied splits. Floating-point
rounding breaks these ties, so sums must follow the original row order to match MLlib's choice.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from ebbtide.model.cell_blocks import NEG, POS, RESIDUALS

# Exceeds the rounding error in a gain, assuming a million residuals per task, each in [-4, 4].
GAIN_TOLERANCE = 1e-8
PURE_VARIANCE = np.finfo(float).eps
WEIGHT, SUM, SQUARES = range(3)


class _RowStats(NamedTuple):
    """Statistics for a set of rows: its key (class counts and checksum) and its sums, once known."""

    key: tuple[float, ...]
    sums: tuple[float, ...] | None = None


class _Split(NamedTuple):
    feature: int
    last_bin: int
    gain: float
    sides: tuple[_RowStats, ...]


@dataclass
class _Node:
    rows: _RowStats
    split: _Split | None = None
    left: int = -1


class GrowingTree:
    """An incrementally built tree, complete once ``to_count`` and ``to_sum`` are both empty.

    Until a node's row sums are available, it provisionally uses the best split from its histogram,
    so one pass over the rows usually finalizes all levels. ``splits`` holds (node, feature, last
    left bin) tuples. ``sample_features(n)`` returns the feature subsets for the first ``n`` nodes.
    """

    def __init__(
        self,
        cuts: Sequence[np.ndarray],
        max_depth: int,
        min_rows_per_leaf: int,
        churn_weight: float,
        sample_features: Callable[[int], list[list[int]]],
    ) -> None:
        self._cuts = cuts
        self._max_depth = max_depth
        self._min_rows = min_rows_per_leaf
        self._churn_weight = churn_weight
        self._draw_features = sample_features
        self._histograms: dict[tuple, np.ndarray] = {}
        self._sums: dict[tuple, np.ndarray] = {}
        self._shortlists: dict[tuple, tuple[list[int], _Split | None]] = {}
        self._decisions: dict[tuple, _Split | None] = {}
        self._nodes = [_Node(_RowStats(()))]
        self.splits: list[tuple[int, int, int]] = []
        self.to_count = [0]
        self.to_sum: dict[int, list[int]] = {}

    def add_histograms(self, histograms: np.ndarray) -> None:
        """Store the histograms for the nodes in ``to_count`` and rebuild the tree."""
        keys = [self._key(node_id) for node_id in self.to_count]
        self._histograms.update(zip(keys, histograms, strict=True))
        self._grow()

    def add_sums(self, sums: np.ndarray) -> None:
        """Store the per-bin sums for the features in ``to_sum`` and rebuild the tree."""
        keys = [
            (self._key(node_id), feature)
            for node_id, features in self.to_sum.items()
            for feature in features
        ]
        self._sums.update(zip(keys, sums, strict=True))
        self._grow()

    def predictions(self) -> np.ndarray:
        """Return the mean residual of each node."""
        sums = np.array([node.rows.sums for node in self._nodes]).T
        return sums[SUM] / sums[WEIGHT]

    def node_rows(self) -> Iterator[dict]:
        """Yield nodes for ``trees.write_ensemble``, pruning splits with equal leaf predictions."""
        predictions, children = self.predictions(), {}
        for node_id, *_ in reversed(self.splits):
            left = self._nodes[node_id].left
            right = self._nodes[node_id].left + 1
            if (
                left in children
                or right in children
                or predictions[left] != predictions[right]
            ):
                children[node_id] = left, right
            else:
                predictions[node_id] = predictions[left]
        retained_ids = sorted(
            [0, *(child for pair in children.values() for child in pair)]
        )
        output_ids = {node_id: idx for idx, node_id in enumerate(retained_ids)}
        for node_id in retained_ids:
            node = self._nodes[node_id]
            is_leaf = node_id not in children
            left, right = (
                (-1, -1) if is_leaf else map(output_ids.get, children[node_id])
            )
            feature, last_bin, gain, _ = (-1, -1, -1.0, ()) if is_leaf else node.split
            counts = node.rows.key or self._histograms[()][:, 0].sum(axis=-1)
            yield {
                "id": output_ids[node_id],
                "prediction": predictions[node_id],
                "impurity": _variance(node.rows.sums),
                "impurityStats": node.rows.sums,
                "rawCount": int(_row_count(counts)),
                "gain": gain,
                "leftChild": left,
                "rightChild": right,
                "split": {
                    "featureIndex": feature,
                    "leftCategoriesOrThreshold": (
                        [] if is_leaf else [self._cuts[feature][last_bin]]
                    ),
                    "numCategories": -1,
                },
            }

    def _grow(self) -> None:
        self.splits, self.to_count, self.to_sum = [], [], {}
        self._nodes = [_Node(_RowStats(()))]
        first_feature = next(
            (feature for feature in self._features(0) if len(self._cuts[feature])), 0
        )
        if self._has_sums(0, [first_feature]):
            left, right = _split_histogram(self._sums[(), first_feature])
            self._nodes[0].rows = _RowStats((), tuple((left + right)[:, 0]))
        level_nodes, subset_offset = [0], 0
        for _ in range(self._max_depth):
            if missing := [
                node_id for node_id in level_nodes if not self._has_histogram(node_id)
            ]:
                self.to_count = sorted(
                    {self._siblings(node_id)[0] for node_id in missing}
                )
                return
            first_child_id = len(self._nodes)
            for subset_idx, node_id in enumerate(level_nodes, subset_offset):
                self._split(node_id, self._features(subset_idx))
            subset_offset += len(level_nodes)
            child_ids = reversed(range(first_child_id, len(self._nodes)))
            level_nodes = [
                node_id
                for node_id in child_ids
                if not _is_pure(self._nodes[node_id].rows)
            ]

    def _split(self, node_id: int, features: tuple[int, ...]) -> None:
        node = self._nodes[node_id]
        if (node.rows.key, features) not in self._shortlists:
            self._shortlists[node.rows.key, features] = self._shortlist(
                node.rows, features
            )
        shortlist, node.split = self._shortlists[node.rows.key, features]
        if shortlist and self._has_sums(node_id, shortlist) and node.rows.sums:
            if (node.rows, features) not in self._decisions:
                self._decisions[node.rows, features] = self._decide(
                    node.rows, shortlist
                )
            node.split = self._decisions[node.rows, features]
        if node.split:
            node.left = len(self._nodes)
            self.splits.append((node_id, node.split.feature, node.split.last_bin))
            self._nodes += map(_Node, node.split.sides)

    def _shortlist(
        self, stats: _RowStats, features: Sequence[int]
    ) -> tuple[list[int], _Split | None]:
        """Return the features within tolerance of the best gain, and the provisional best split."""
        counts, (feature_positions, bins) = self._candidates(stats, features)
        if not len(feature_positions):
            return [], None
        left, right = (side[:, feature_positions, bins] for side in counts)
        left_weight, right_weight = (
            side[NEG] + self._churn_weight * side[POS] for side in (left, right)
        )
        mean_diff = left[RESIDUALS] / left_weight - right[RESIDUALS] / right_weight
        gains = (
            left_weight * right_weight * (mean_diff / (left_weight + right_weight)) ** 2
        )
        best = gains.argmax()
        near_best = dict.fromkeys(
            feature_positions[gains >= gains[best] - GAIN_TOLERANCE].tolist()
        )
        child_stats = tuple(
            _RowStats(tuple(side[:RESIDUALS, best].tolist())) for side in (left, right)
        )
        split = _Split(
            features[feature_positions[best]], int(bins[best]), gains[best], child_stats
        )
        return [features[position] for position in near_best], split

    def _decide(self, stats: _RowStats, features: Sequence[int]) -> _Split | None:
        counts, (feature_positions, bins) = self._candidates(stats, features)
        sums = _split_histogram(
            np.stack([self._sums[stats.key, feature] for feature in features], axis=1)
        )
        left, right = (side[:, feature_positions, bins] for side in sums)
        total_weight = left[WEIGHT] + right[WEIGHT]
        gains = _variance(stats.sums)
        for side in left, right:
            gains = gains - side[WEIGHT] / total_weight * _variance(side)
        best = gains.argmax()
        split_idx = ..., feature_positions[best], bins[best]
        child_stats = tuple(
            _RowStats(
                tuple(side_counts[split_idx][:RESIDUALS].tolist()),
                tuple(side_sums[split_idx].tolist()),
            )
            for side_counts, side_sums in zip(counts, sums, strict=True)
        )
        split = _Split(
            features[feature_positions[best]], int(bins[best]), gains[best], child_stats
        )
        return split if split.gain > 0 else None

    def _candidates(
        self, stats: _RowStats, features: Sequence[int]
    ) -> tuple[tuple, tuple]:
        """Return left and right totals per cut, and the indices where both sides have enough rows."""
        counts = _split_histogram(self._histograms[stats.key].take(features, axis=1))
        return counts, np.nonzero(
            np.minimum(*map(_row_count, counts)) >= self._min_rows
        )

    def _has_histogram(self, node_id: int) -> bool:
        """Check for a histogram, deriving the larger sibling's as the parent's minus the smaller's."""
        if self._key(node_id) not in self._histograms:
            smaller_key, larger_key = map(self._key, self._siblings(node_id))
            if smaller_key not in self._histograms:
                return False
            parent_key = self._key(self.splits[(node_id - 1) // 2][0])
            self._histograms[larger_key] = (
                self._histograms[parent_key] - self._histograms[smaller_key]
            )
        return True

    def _has_sums(self, node_id: int, features: Sequence[int]) -> bool:
        """Return whether all ``features`` have sums, queuing any missing ones in ``to_sum``."""
        if missing := [
            feature
            for feature in features
            if (self._key(node_id), feature) not in self._sums
        ]:
            self.to_sum[node_id] = sorted({*self.to_sum.get(node_id, ()), *missing})
        return not missing

    def _siblings(self, node_id: int) -> list[int]:
        left = node_id - 1 + node_id % 2
        return sorted(
            (left, left + 1), key=lambda sibling_id: _row_count(self._key(sibling_id))
        )

    def _features(self, subset_idx: int) -> tuple[int, ...]:
        return tuple(
            self._draw_features(4 ** max((subset_idx.bit_length() + 1) // 2, 2))[
                subset_idx
            ]
        )

    def _key(self, node_id: int) -> tuple:
        return self._nodes[node_id].rows.key


def _split_histogram(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    left = histogram.cumsum(axis=-1)
    return left, left[..., -1:] - left


def _row_count(counts: Sequence) -> np.ndarray:
    return counts[NEG] + counts[POS]


def _variance(sums: Sequence) -> np.ndarray:
    return (sums[SQUARES] - sums[SUM] * sums[SUM] / sums[WEIGHT]) / sums[WEIGHT]


def _is_pure(stats: _RowStats) -> bool:
    return bool(stats.sums) and abs(_variance(stats.sums)) < PURE_VARIANCE
