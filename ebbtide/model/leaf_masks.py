"""Batch scoring with leaf bitmasks: unmodified, with one feature replaced, or after each tree.

Each feature value rules out some of the ensemble's leaves, and all features together leave exactly
one leaf per tree (Lucchese et al. 2015). With one bit per leaf, replacing a feature only replaces
one mask, so no tree has to be traversed again.

This module is serialized with tasks and runs on executors, so its only dependency is NumPy.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import accumulate

import numpy as np

_LEAVES_PER_WORD = 64


class LeafMasks:
    """Bitmasks of the leaves reachable from each bin defined by a feature's ascending ``cuts``."""

    def __init__(self, trees: Sequence, cuts: Sequence[Sequence[float]]) -> None:
        self._cuts = [np.array(feature_cuts, dtype=float) for feature_cuts in cuts]
        self._masks = [
            _band_masks(trees, *feature) for feature in enumerate(self._cuts)
        ]
        leaf_log_odds = np.concatenate([tree.log_odds for tree in trees])
        bits = np.unpackbits(np.arange(256, dtype=np.uint8)[None], axis=0)
        self._byte_log_odds = (
            np.pad(leaf_log_odds, (0, -len(leaf_log_odds) % 8)).reshape(-1, 8) @ bits
        )

    def exchanged_log_odds(
        self,
        columns: Sequence[np.ndarray],
        replacements: Sequence[np.ndarray],
        feature_indices: Sequence[int],
    ) -> np.ndarray:
        """Return each row's baseline log-odds, then its log-odds with each given feature replaced."""
        masks = [self._reachable(*feature) for feature in enumerate(columns)]
        variants = [self._log_odds(masks)]
        for feature_idx in feature_indices:
            other_masks = masks[:feature_idx] + masks[feature_idx + 1 :]
            variants.append(
                self._log_odds(
                    [
                        *other_masks,
                        self._reachable(feature_idx, replacements[feature_idx]),
                    ]
                )
            )
        return np.column_stack(variants)

    def _reachable(self, feature_idx: int, values: np.ndarray) -> np.ndarray:
        return self._masks[feature_idx].take(
            np.searchsorted(self._cuts[feature_idx], values), axis=0
        )

    def _log_odds(self, masks: Sequence[np.ndarray]) -> np.ndarray:
        combined_mask = reduce(np.bitwise_and, masks)
        total = np.zeros(len(combined_mask))
        for log_odds, byte in zip(self._byte_log_odds, combined_mask.T, strict=True):
            total += log_odds.take(byte)
        return total


class RoundMasks:
    """Per-tree leaf bitmasks, packed into machine words, for only the features each tree uses."""

    def __init__(self, trees: Sequence, cuts: Sequence[Sequence[float]]) -> None:
        self._cuts = cuts
        self._trees = [list(_iter_mask_words(tree, cuts)) for tree in trees]

    def log_odds(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """Return each row's log-odds from the full ensemble."""
        return sum(self._tree_log_odds(columns))

    def running_log_odds(self, columns: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield the rows' cumulative log-odds after each tree."""
        return accumulate(self._tree_log_odds(columns))

    def _tree_log_odds(self, columns: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
        bins = [
            np.searchsorted(*feature)
            for feature in zip(self._cuts, columns, strict=True)
        ]

        def find_leaf_indices(masks: dict[int, np.ndarray]) -> np.ndarray:
            word = reduce(
                np.bitwise_and,
                (
                    bin_masks.take(bins[feature_idx])
                    for feature_idx, bin_masks in masks.items()
                ),
            )
            return np.bitwise_count(word - 1)

        for words in self._trees:
            yield reduce(
                np.add,
                (log_odds.take(find_leaf_indices(masks)) for masks, log_odds in words),
            )


def _iter_mask_words(
    tree: tuple, cuts: Sequence[Sequence[float]]
) -> Iterator[tuple[dict, np.ndarray]]:
    """Yield per-feature masks and per-bit log-odds for each word of leaves; an empty word scores 0."""
    reachability = {
        feature_idx: _leaf_reachability(tree, feature_idx, cuts[feature_idx])
        for feature_idx in np.unique(tree.feature)
    }
    for start in range(0, len(tree.log_odds), _LEAVES_PER_WORD):
        leaf_slice = slice(start, start + _LEAVES_PER_WORD)
        num_leaves = len(tree.log_odds[leaf_slice])
        bits = 1 << np.arange(num_leaves, dtype=np.min_scalar_type(2**num_leaves - 1))
        log_odds = np.pad(
            tree.log_odds[leaf_slice], (0, _LEAVES_PER_WORD + 1 - num_leaves)
        )
        yield {
            feature_idx: reachable[:, leaf_slice] @ bits
            for feature_idx, reachable in reachability.items()
        }, log_odds


def _band_masks(trees: Sequence, feature_idx: int, cuts: np.ndarray) -> np.ndarray:
    return np.packbits(
        np.hstack([_leaf_reachability(tree, feature_idx, cuts) for tree in trees]),
        axis=1,
    )


def _leaf_reachability(
    tree: tuple, feature_idx: int, cuts: Sequence[float]
) -> np.ndarray:
    """Return a (bin, leaf) matrix of whether each feature bin satisfies the leaf's conditions."""
    upper_edges = np.append(cuts, np.inf)[:, None, None]
    in_bounds = (tree.lower < upper_edges) & (upper_edges <= tree.upper)
    return ((tree.feature != feature_idx) | in_bounds).all(axis=2)
