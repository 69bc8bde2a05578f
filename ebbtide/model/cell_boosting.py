"""Gradient boosting for large tables, using about one pass over the rows per tree.

A single shuffle aggregates the rows into cells with row counts; the binning bounds the number of
cells. Splits are searched level by level on the cells, and a pass over the rows then resolves the
few that remain ambiguous. Each job handles all hyperparameter candidates at once, and only per-bin
sums are collected from the executors.
"""

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from functools import partial
from itertools import batched
from operator import itemgetter
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.model import cell_blocks, sampling
from ebbtide.model.growing import GrowingTree

if TYPE_CHECKING:
    from ebbtide.model.boosting import BoostingParams

# Pickle by value so executors need NumPy and PyArrow, but not this package.
cloudpickle.register_pickle_by_value(cell_blocks)

BATCHES_PER_BLOCK = 6
ROWS_PER_MERGE = 1_000_000
MIN_ROWS_PER_TASK = 400_000
MAX_RESULTS_COLLECTED = 512
# Recompute margins from scratch at this interval to bound the lineage and the cached sample masks.
ROUNDS_PER_STRETCH = 25
# Reapplying this few trees to the row margins is cheaper than caching after every tree.
TREES_PER_CACHING = 5


def cell_settings(params: "BoostingParams") -> tuple:
    """Return the parameters that must match for candidates to share cells."""
    return (
        params.features,
        params.max_bins,
        params.rounds,
        params.row_fraction,
        params.seed,
    )


def tree_weights(params: "BoostingParams") -> list[float]:
    """Return 1.0 for the first tree, which fits the labels, and the learning rate for the rest."""
    return [1.0, *[params.learning_rate] * (params.rounds - 1)]


def train_boosted_trees(
    rows: DataFrame, cuts: Sequence[np.ndarray], params: "BoostingParams"
) -> RDD:
    """Bin ``rows`` (features, then the label) into blocks, preserving partitioning and order."""
    bin_dtype = np.min_scalar_type(params.max_bins)
    batches_per_block = BATCHES_PER_BLOCK

    @F.arrow_udf("binary")
    def encode(*columns: pa.Array) -> pa.Array:
        return cell_blocks.encode(cuts, bin_dtype, columns)

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_group in batched(batches, batches_per_block):
            encoded = pa.concat_arrays([batch["row"] for batch in batch_group])
            block = cell_blocks.decode(encoded, len(cuts), bin_dtype)
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    value_cols = (F.col(name).cast("double") for name in rows.columns)
    sample_masks = sampling.build_subsample_masks(
        params.rounds, params.row_fraction, params.seed
    )
    blocks_df = rows.select(encode(*value_cols, *sample_masks).alias("row")).mapInArrow(
        pack_blocks, "block binary"
    )
    return blocks_df.rdd.map(lambda row: pickle.loads(row.block))


def count_cells(binned_rdd: RDD, row_count: int, rounds: int) -> RDD:
    """Aggregate blocks of binned rows into blocks of cells."""
    num_tasks = min(
        math.ceil(row_count / MIN_ROWS_PER_TASK), binned_rdd.context.defaultParallelism
    )
    num_shards = num_tasks * math.ceil(row_count / ROWS_PER_MERGE / num_tasks)
    max_buffered_rows = 2 * ROWS_PER_MERGE

    def merge_partition(records: Iterator[tuple]) -> Iterator[tuple]:
        """Merge one shard. Skewed shards are merged in batches, so a cell may appear once per batch."""
        chunks, buffered_rows = [], 0
        for _, chunk in records:
            chunks.append(chunk)
            if (
                buffered_rows := buffered_rows + chunk[0].shape[1]
            ) >= max_buffered_rows:
                yield from cell_blocks.merge(chunks, rounds)
                chunks, buffered_rows = [], 0
        if chunks:
            yield from cell_blocks.merge(chunks, rounds)

    sharded_rdd = binned_rdd.flatMap(partial(cell_blocks.deal, num_shards)).partitionBy(
        num_shards, int
    )
    return sharded_rdd.mapPartitions(merge_partition).coalesce(num_tasks)


def boost(
    rows: DataFrame,
    row_count: int,
    cuts: Sequence[np.ndarray],
    param_grid: Sequence["BoostingParams"],
    churn_weight: float,
) -> list[list[list[dict]]]:
    """Train all candidates and return their nodes by tree. Their ``cell_settings`` must match."""
    binned_rdd = train_boosted_trees(rows, cuts, param_grid[0])
    num_bins = max(map(len, cuts)) + 1
    ensembles: list[list[list[dict]]] = [[] for _ in param_grid]
    margin_updates: list[list[tuple]] = [[] for _ in param_grid]

    def init_tree(params: "BoostingParams", round_idx: int) -> GrowingTree:
        sample_features = partial(
            sampling.feature_draws,
            binned_rdd.context,
            features=len(cuts),
            fraction=params.feature_fraction,
            seed=params.seed + round_idx,
        )
        return GrowingTree(
            cuts,
            params.max_depth,
            params.min_rows_per_leaf,
            churn_weight,
            sample_features,
        )

    cache_every = max(TREES_PER_CACHING // len(param_grid), 1)
    with (
        closing(
            _MarginCache(
                binned_rdd, np.asarray, rounds_per_entry=8, cache_every=cache_every
            )
        ) as row_cache,
        closing(
            _MarginCache(
                count_cells(binned_rdd, row_count, param_grid[0].rounds), itemgetter(0)
            )
        ) as cell_cache,
    ):
        for round_idx in range(param_grid[0].rounds):
            rows_rdd, cells_rdd = row_cache.start_round(
                margin_updates
            ), cell_cache.start_round(margin_updates)
            trees = [init_tree(params, round_idx) for params in param_grid]
            while any(tree.to_count or tree.to_sum for tree in trees):
                if any(tree.to_count for tree in trees):
                    _count(cells_rdd, trees, num_bins, churn_weight)
                else:
                    _aggregate_row_sums(
                        rows_rdd, trees, round_idx, num_bins, churn_weight
                    )
            for params, tree, ensemble, updates in zip(
                param_grid, trees, ensembles, margin_updates, strict=True
            ):
                ensemble.append(list(tree.node_rows()))
                updates.append(
                    (tree.splits, tree_weights(params)[round_idx] * tree.predictions())
                )
    return ensembles


class _MarginCache:
    """Caches blocks with the sample masks for upcoming rounds and each candidate's margins."""

    def __init__(
        self,
        blocks_rdd: RDD,
        get_bins: Callable,
        rounds_per_entry: int = 1,
        cache_every: int = 1,
    ) -> None:
        self._blocks = blocks_rdd.persist(StorageLevel.DISK_ONLY)
        self._bins_of = get_bins
        self._rounds_per_entry = rounds_per_entry
        self._cache_every = cache_every
        self._cached_round = 0
        self._cached: list[RDD] = []

    def start_round(self, margin_updates: Sequence[list]) -> RDD:
        """Return the blocks with all ``margin_updates`` applied and this round's sample mask first."""
        round_idx = len(margin_updates[0])
        rounds_per_entry = self._rounds_per_entry
        get_bins = self._bins_of
        if round_idx % ROUNDS_PER_STRETCH:
            source_rdd, source_round = self._cached[-1], self._cached_round
            mask_slice = slice(
                round_idx // rounds_per_entry - source_round // rounds_per_entry, None
            )
        else:
            initial_margins = [None] * len(margin_updates)
            source_rdd, source_round = (
                self._blocks.map(lambda block: (*block, initial_margins)),
                0,
            )
            mask_slice = slice(
                round_idx // rounds_per_entry,
                (round_idx + ROUNDS_PER_STRETCH - 1) // rounds_per_entry + 1,
            )
        pending_updates = [updates[source_round:] for updates in margin_updates]

        def update_block(block: tuple) -> tuple:
            static_data, sample_masks, margins = block
            add_trees = partial(cell_blocks.add_trees, get_bins(static_data))
            return (
                static_data,
                sample_masks[mask_slice],
                list(map(add_trees, margins, pending_updates)),
            )

        if len(self._cached) > 1:
            self._cached.pop(0).unpersist()
        blocks_rdd = source_rdd.map(update_block)
        if round_idx % ROUNDS_PER_STRETCH % self._cache_every == 0:
            self._cached.append(blocks_rdd.persist(StorageLevel.MEMORY_AND_DISK))
            self._cached_round = round_idx
        return blocks_rdd

    def close(self) -> None:
        """Unpersist all cached RDDs."""
        for rdd in (*self._cached, self._blocks):
            rdd.unpersist()


def _count(
    cells_rdd: RDD, trees: Sequence[GrowingTree], num_bins: int, churn_weight: float
) -> None:
    requests = [(tree.splits, tree.to_count) for tree in trees]

    def compute_block_histograms(block: tuple) -> list[np.ndarray]:
        cell_data, sample_masks, margins = block
        return [
            cell_blocks.compute_histograms(
                cell_data, sample_masks[0], margin, *request, num_bins, churn_weight
            )
            for margin, request in zip(margins, requests, strict=True)
        ]

    for tree, histograms in zip(
        trees, _tree_reduce_sum(cells_rdd.map(compute_block_histograms)), strict=True
    ):
        tree.add_histograms(histograms)


def _aggregate_row_sums(
    rows: RDD,
    trees: Sequence[GrowingTree],
    round_idx: int,
    num_bins: int,
    churn_weight: float,
) -> None:
    requests = [(tree.splits, tree.to_sum) for tree in trees]

    def sum_partition(blocks: Iterator[tuple]) -> Iterator[list[np.ndarray]]:
        sums = [
            np.zeros((sum(map(len, features_by_node.values())), 3, num_bins))
            for _, features_by_node in requests
        ]
        for block, sample_masks, margins in blocks:
            is_sampled = cell_blocks.is_sampled(sample_masks[0], round_idx)
            for tree_sums, margin, request in zip(sums, margins, requests, strict=True):
                cell_blocks.accumulate_row_sums(
                    tree_sums, block, is_sampled, margin, *request, churn_weight
                )
        yield sums

    for tree, sums in zip(
        trees, _tree_reduce_sum(rows.mapPartitions(sum_partition)), strict=True
    ):
        tree.add_sums(sums)


def _tree_reduce_sum(results_rdd: RDD) -> list[np.ndarray]:
    depth = 1 if results_rdd.getNumPartitions() <= MAX_RESULTS_COLLECTED else 2
    return results_rdd.treeReduce(
        lambda left, right: list(map(np.add, left, right)), depth
    )
