"""Column-oriented blocks of binned rows and cells: one array row per feature, one for the label.

A cell aggregates all rows with the same bins and label. These rows always have the same residual,
so a histogram only needs the number of them sampled for each tree.

This module is serialized with the tasks that run it, so it depends only on NumPy and PyArrow.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa

NEG, POS, CHECKSUM, RESIDUALS = range(4)
BLOCK_LENGTH = 2**17
MAX_CODES_PER_BUNDLE = 512
_HASH_FACTOR = 0x9E3779B97F4A7C15
_LN2_HIGH = 6.93147180369123816490e-01
_LN2_LOW = 1.90821492927058770002e-10
_EXP_POLYNOMIAL = (
    4.13813679705723846039e-08,
    -1.65339022054652515390e-06,
    6.61375632143793436117e-05,
    -2.77777777770155933842e-03,
    1.66666666666666019037e-01,
)


def encode(
    bin_cuts: Sequence[np.ndarray], kind: np.dtype, columns: Sequence[pa.Array]
) -> pa.Array:
    """Serialize each row's feature bins, label and sampling bitmask to bytes."""
    values = [column.to_numpy(zero_copy_only=False) for column in columns]
    *features, label = values[: len(bin_cuts) + 1]
    if not all(np.isfinite(feature).all() for feature in features):
        raise ValueError("cannot fit a row with a null, NaN or infinite feature")
    if not ((label == 0) | (label == 1)).all():
        raise ValueError("cannot fit a row whose label is neither 0 nor 1")
    matrix = np.array(
        [*map(np.searchsorted, bin_cuts, features), *values[len(bin_cuts) :]], kind
    )
    return _as_binary(matrix).cast(pa.binary())


def decode(
    encoded: pa.Array, features: int, kind: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize rows into a block and its per-round sampling bitmasks, preserving row order."""
    data = np.frombuffer(encoded.buffers()[2], np.uint8, encoded.total_values_length)
    matrix = data.view(kind).reshape(len(encoded), -1).T
    return matrix[: features + 1].copy(), matrix[features + 1 :].astype(
        np.uint8, order="C"
    )


def deal(shards: int, block: tuple) -> Iterator[tuple[int, tuple]]:
    """Hash-partition a block so that all rows of a cell go to the same shard."""
    shard_ids = (_hash_block(block[0]) % shards).astype(np.min_scalar_type(shards))
    indices_by_shard = np.split(
        shard_ids.argsort(kind="stable"), np.bincount(shard_ids).cumsum()
    )
    for shard_id, indices in enumerate(indices_by_shard):
        if len(indices):
            yield shard_id, tuple(array.take(indices, axis=1) for array in block)


def merge(row_blocks: Sequence[tuple], rounds: int) -> Iterator[tuple]:
    """Aggregate rows into cell blocks with bundles, fingerprints and per-round sample counts."""
    rows, sample_bits = map(np.hstack, zip(*row_blocks, strict=True))
    cell_ids = _as_binary(rows).dictionary_encode().indices.to_numpy().astype(np.intp)
    cell_sizes = np.bincount(cell_ids)
    row_indices = _representative_indices(cell_ids)
    sample_counts = np.empty(
        (rounds, len(cell_sizes)), np.min_scalar_type(cell_sizes.max())
    )
    for round_index in range(rounds):
        sample_counts[round_index] = np.bincount(
            cell_ids, is_sampled(sample_bits[round_index // 8], round_index)
        )
    # Store the few large cells separately so that all other counts fit in one byte.
    large_cells = np.flatnonzero(cell_sizes > 255)
    small_cells = np.flatnonzero(cell_sizes <= 255)
    for chunk in filter(
        len,
        [
            large_cells,
            *np.array_split(small_cells, 1 + len(small_cells) // BLOCK_LENGTH),
        ],
    ):
        cells = rows.take(row_indices[chunk], axis=1)
        count_dtype = np.min_scalar_type(cell_sizes[chunk].max())
        cell_block = (
            cells,
            bundle_features(cells[:-1]),
            (_hash_block(cells) >> 48).astype(np.uint16),
        )
        yield cell_block, sample_counts.take(chunk, axis=1).astype(count_dtype)


def is_sampled(sample_bits: np.ndarray, round_index: int) -> np.ndarray:
    """Return a mask of the rows sampled in a round, given the bitmask byte for that round."""
    return sample_bits & (1 << round_index % 8) > 0


def bundle_features(features: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Bundle adjacent features whose bins have low joint cardinality, such as date parts.

    A bundle is aggregated in one pass. It holds a code per cell and the feature bins for each code.
    """
    bundles = {}
    start = 0
    codes = np.zeros(features.shape[1], np.intp)
    for feature_index, feature_bins in enumerate(features):
        combined = codes * (int(feature_bins.max()) + 1) + feature_bins
        if np.count_nonzero(np.bincount(combined)) > MAX_CODES_PER_BUNDLE:
            start, combined = feature_index, feature_bins
        codes = (np.bincount(combined) > 0).cumsum().take(combined) - 1
        codebook = features[start : feature_index + 1, _representative_indices(codes)]
        bundles[start] = codes.astype(np.min_scalar_type(codes.max())), codebook.T
    return list(bundles.values())


def add_trees(
    block: np.ndarray, margin: np.ndarray | None, trees: Sequence
) -> np.ndarray | None:
    """Return the margins with the predictions of ``trees``, (splits, node values) pairs, added."""
    for splits, values in trees:
        margin = values.take(_nodes(block, splits)) + (
            0.0 if margin is None else margin
        )
    return margin


def compute_histograms(
    cell_block: tuple,
    sample_counts: np.ndarray,
    margin: np.ndarray | None,
    splits: Sequence[tuple],
    target_nodes: Sequence[int],
    num_bins: int,
    churn_weight: float,
) -> np.ndarray:
    """Compute a cell block's histograms, indexed by target node, statistic, feature and bin.

    The checksum sums the cell fingerprints to distinguish row sets with equal class counts.
    """
    if not target_nodes:
        return np.zeros(0)
    _raise_mmap_threshold()
    cells, bundles, fingerprints = cell_block
    nodes = _nodes(cells, splits)
    selected = np.flatnonzero(
        np.any([nodes == node for node in target_nodes], axis=0) & (sample_counts > 0)
    )
    label = cells[-1].take(selected)
    row_counts = sample_counts.take(selected).astype(float)
    node_positions = np.zeros(2 * len(splits) + 1, np.intp)
    node_positions[target_nodes] = np.arange(len(target_nodes))
    group_ids = (
        node_positions.take(nodes.take(selected)) + np.intp(len(target_nodes)) * label
    )
    residual = _residuals(label, margin if margin is None else margin.take(selected))
    stats = (
        row_counts,
        row_counts * fingerprints.take(selected),
        row_counts * residual,
    )
    histograms = []
    offsets = num_bins * np.arange(4 * len(target_nodes))[:, None]
    for codes, codebook in bundles:
        indices, shape = group_ids * len(codebook) + codes.take(selected), (
            2,
            len(target_nodes),
            len(codebook),
        )
        counts, checksums, (neg, pos) = (
            _scatter_add(indices, stat, shape) for stat in stats
        )
        stats_by_code = np.stack(
            [*counts, sum(checksums), neg + churn_weight * pos], axis=1
        )
        histograms += [
            _scatter_add(
                offsets + bins, stats_by_code, (len(target_nodes), 4, num_bins)
            )
            for bins in codebook.T
        ]
    return np.stack(histograms, axis=2)


def accumulate_row_sums(
    sums: np.ndarray,
    rows: np.ndarray,
    sample_mask: np.ndarray,
    margin: np.ndarray | None,
    splits: Sequence[tuple],
    features_by_node: Mapping[int, Sequence[int]],
    churn_weight: float,
) -> None:
    """Add the weight, weighted residual and weighted squared residual to ``sums`` in row order.

    ``sums`` has one entry, indexed by statistic and bin, for each node and feature pair in
    ``features_by_node``.
    """
    if not features_by_node:
        return
    _raise_mmap_threshold()
    node_masks, entries = [sample_mask], iter(sums)
    for node, feature, split_bin in splits:
        left_mask = node_masks[node] & (rows[feature] <= split_bin)
        node_masks += [left_mask, node_masks[node] ^ left_mask]
    residual = _residuals(rows[-1], margin, strict_exp)
    weight = np.array([1.0, churn_weight]).take(rows[-1])
    weighted_residual = weight * residual
    row_stats = weight, weighted_residual, weighted_residual * residual
    for node, features in features_by_node.items():
        selected = np.flatnonzero(node_masks[node])
        node_stats = [stat.take(selected) for stat in row_stats]
        for feature in features:
            bin_indices = rows[feature].take(selected).astype(np.intp)
            for total, stat in zip(next(entries), node_stats, strict=True):
                np.add.at(total, bin_indices, stat)


def strict_exp(powers: np.ndarray) -> np.ndarray:
    """Compute exp with Java's ``StrictMath`` algorithm. NumPy often differs in the last bit."""
    powers = powers.clip(-700, 700)
    exponents = np.rint(powers * math.log2(math.e))
    high = powers - exponents * _LN2_HIGH
    low = exponents * _LN2_LOW
    remainder = high - low
    square = remainder * remainder
    series = square * _EXP_POLYNOMIAL[0]
    for coefficient in _EXP_POLYNOMIAL[1:]:
        series += coefficient
        series *= square
    series = remainder - series
    return np.ldexp(
        1 - ((low - remainder * series / (2 - series)) - high),
        exponents.astype(np.int32),
    )


def _residuals(
    label: np.ndarray, margin: np.ndarray | None, exp: Callable = np.exp
) -> np.ndarray:
    """Return the negative log loss gradient. The first tree has no margin and fits -1/+1 labels."""
    sign = 2.0 * label - 1
    return sign if margin is None else 4 * sign / (1 + exp(2 * sign * margin))


def _raise_mmap_threshold() -> None:
    """Allocate and free a large array so that glibc reuses block memory instead of remapping it."""
    np.empty(28_000_000, np.uint8)


def _scatter_add(
    indices: np.ndarray, values: np.ndarray, shape: tuple[int, ...]
) -> np.ndarray:
    return np.bincount(indices.ravel(), values.ravel(), math.prod(shape)).reshape(shape)


def _nodes(block: np.ndarray, splits: Sequence[tuple]) -> np.ndarray:
    """Return the node each row or cell reaches. Split ``n`` creates ``2n + 1`` and ``2n + 2``."""
    nodes = np.zeros(block.shape[1], np.min_scalar_type(2 * len(splits)))
    for split_index, (node, feature, split_bin) in enumerate(splits):
        left_offset = nodes.dtype.type(2 * split_index + 1 - node)
        in_node = nodes == node
        goes_right = block[feature] > split_bin
        nodes += in_node.view(np.uint8) * (left_offset + goes_right.view(np.uint8))
    return nodes


def _hash_block(block: np.ndarray) -> np.ndarray:
    hashes = np.ones(block.shape[1], np.uint64)
    for values in block:
        hashes = (hashes + values) * _HASH_FACTOR
        hashes ^= hashes >> 32
    return hashes


def _representative_indices(group_ids: np.ndarray) -> np.ndarray:
    """Return the index of one occurrence of each group id. Ids must be consecutive from 0."""
    indices = np.empty(group_ids.max() + 1, np.intp)
    indices[group_ids] = np.arange(len(group_ids))
    return indices


def _as_binary(matrix: np.ndarray) -> pa.Array:
    arrow_type = pa.binary(len(matrix) * matrix.itemsize)
    data = pa.py_buffer(matrix.T.tobytes())
    return pa.Array.from_buffers(arrow_type, matrix.shape[1], [None, data])
