"""Similarity digests from statistically improbable features (after Roussev 2010).

Each byte window is assigned an entropy class, and classes are ranked by their rarity in a corpus.
A window that is the rarest in many overlapping neighbourhoods is a *feature*. Selection depends
only on nearby bytes, so shared text yields the same features at any offset. Features are inserted
in text order into a chain of small Bloom filters, which forms the digest. The similarity of two
digests is the bit overlap of their filters beyond that expected by chance.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from ebbtide.llm import arrays
from ebbtide.llm.arrays import ArrowColumn

# Bytes per window and windows per neighbourhood; must be a power of two.
WINDOW = 32
MIN_WINS = 8
# Windows with fewer bits per byte are separator lines and padding, which unrelated texts share.
MIN_ENTROPY = 2
FILTER_BITS = 2048
BITS_PER_FEATURE = 5
FEATURES_PER_FILTER = 160
# Overlap only counts once it is this many standard deviations above that of unrelated filters.
CHANCE_OVERLAP_SIGMAS = 3

# A window's class is the sum of c * log2(c) over its byte counts, in units of 1/8. Integers keep
# the rolling sum exact, and the entropy is log2(WINDOW) - class / (8 * WINDOW).
_ENTROPY_TERMS = np.rint(
    8 * np.arange(WINDOW + 1) * np.log2(np.maximum(np.arange(WINDOW + 1), 1))
)
_ENTROPY_DELTAS = np.diff(_ENTROPY_TERMS).astype(np.int16)
NUM_ENTROPY_CLASSES = int(_ENTROPY_TERMS[-1]) + 1
_CHUNK_BYTES = 2**17


def rank_entropy_classes(docs: DataFrame) -> list[int]:
    """Rank the entropy classes by their frequency across all windows in the corpus, rarest first.

    Digests are only comparable if built with the same ranks, so store the ranks alongside them.
    """

    def count_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_ENTROPY_CLASSES + 1, np.int64)
        for batch in batches:
            for chunk in arrays.iter_chunk_slices(batch["text"], _CHUNK_BYTES):
                classes = compute_entropy_classes(
                    *arrays.to_byte_buffer(batch["text"][chunk])
                )
                counts += np.bincount(classes, minlength=NUM_ENTROPY_CLASSES + 1)
        seen = np.flatnonzero(counts[:NUM_ENTROPY_CLASSES])
        yield pa.record_batch({"class": seen, "windows": counts[seen]})

    partial_counts = docs.select("text").mapInArrow(
        count_classes, "class bigint, windows bigint"
    )
    window_counts = dict(partial_counts.groupBy("class").sum("windows").collect())
    max_informative_class = 8 * WINDOW * (np.log2(WINDOW) - MIN_ENTROPY)
    order = sorted(
        range(NUM_ENTROPY_CLASSES),
        key=lambda c: (c > max_informative_class, window_counts.get(c, 0), c),
    )
    return np.argsort(order).tolist()


def digest(text: Column | str, ranks: Sequence[int]) -> Column:
    """Compute the binary digest of a full text, using 256 bytes per 160 distinct features.

    A text shorter than a window is a single feature. A null or empty text has an empty digest.
    """
    rank_keys = np.array([*ranks, NUM_ENTROPY_CLASSES], np.int64) << 32

    @F.arrow_udf(BinaryType())
    def compute_digests(texts: pa.Array) -> pa.Array:
        chunks = arrays.iter_chunk_slices(texts, _CHUNK_BYTES)
        return pa.concat_arrays(
            [_build_bloom_filter_chains(texts[chunk], rank_keys) for chunk in chunks]
        )

    return compute_digests(text)


def fingerprint(docs: DataFrame, ranks: Sequence[int] | None = None) -> DataFrame:
    """Add a ``fingerprint`` column, computing ``ranks`` from ``docs`` if they are not provided."""
    return docs.withColumn(
        "fingerprint", digest("text", ranks or rank_entropy_classes(docs))
    )


@F.arrow_udf(DoubleType())
def likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    """Return digest similarity (0 to 1): the fraction of bits filters share with their best match.

    Identical digests score 1, even if empty. A null digest is treated as empty.
    """
    (left_filters, left_offsets), (right_filters, right_offsets) = (
        _unpack_bloom_filters(left),
        _unpack_bloom_filters(right),
    )
    left_bits = _count_set_bits(left_filters)
    right_bits = _count_set_bits(right_filters)
    left_best = np.zeros(len(left_filters))
    right_best = np.zeros(len(right_filters))
    row_idx = arrays.get_parent_indices(left_offsets)
    right_lengths = np.diff(right_offsets)
    for chain_pos in range(right_lengths.max(initial=0)):
        left_idx = np.flatnonzero(right_lengths[row_idx] > chain_pos)
        right_idx = right_offsets[row_idx[left_idx]] + chain_pos
        overlap = _count_set_bits(left_filters[left_idx] & right_filters[right_idx])
        matched_bits = _adjust_overlap_for_chance(
            overlap, left_bits[left_idx], right_bits[right_idx]
        )
        left_best[left_idx] = np.maximum(left_best[left_idx], matched_bits)
        np.maximum.at(right_best, right_idx, matched_bits)
    row_idx = np.concatenate([row_idx, arrays.get_parent_indices(right_offsets)])
    matched_bits = np.bincount(
        row_idx, np.concatenate([left_best, right_best]), len(left)
    )
    total_bits = np.bincount(
        row_idx, np.concatenate([left_bits, right_bits]), len(left)
    )
    return pa.array(
        np.where(total_bits > 0, matched_bits / np.maximum(total_bits, 1), 1.0)
    )


def compute_entropy_classes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the entropy class of the window starting at each byte.

    Windows that extend past the end of their text get ``NUM_ENTROPY_CLASSES``.
    """
    matches_before, matches_after = np.zeros((2, len(data)), np.uint8)
    for lag in range(1, WINDOW):
        is_equal = (data[lag:] == data[:-lag]).view(np.uint8)
        matches_before[lag:] += is_equal
        matches_after[:-lag] += is_equal
    deltas = _ENTROPY_DELTAS.take(matches_before)
    deltas[WINDOW:] -= _ENTROPY_DELTAS.take(matches_after[:-WINDOW])
    classes = np.full(len(data), NUM_ENTROPY_CLASSES, np.int16)
    classes[: 1 - WINDOW] = np.cumsum(deltas, dtype=np.int16)[WINDOW - 1 :]
    cross_boundary_idx = (offsets[:, None] - np.arange(1, WINDOW)).ravel()
    classes[cross_boundary_idx[cross_boundary_idx >= 0]] = NUM_ENTROPY_CLASSES
    return classes


def _select_feature_offsets(
    data: np.ndarray, offsets: np.ndarray, rank_keys: np.ndarray
) -> np.ndarray:
    """Return the offsets of windows that rank first in at least ``MIN_WINS`` neighbourhoods.

    Ties go to the leftmost window. Windows that cross a text boundary rank last, which keeps the
    neighbourhoods of adjacent texts separate.
    """
    classes = np.concatenate(
        [
            np.full(WINDOW - 1, NUM_ENTROPY_CLASSES),
            compute_entropy_classes(data, offsets),
        ]
    )
    rolling_min = rank_keys.take(classes) + np.arange(len(classes))
    for level in range(WINDOW.bit_length() - 1):
        rolling_min = np.minimum(rolling_min[2**level :], rolling_min[: -(2**level)])
    run_offsets = arrays.get_run_offsets(rolling_min)
    selected = rolling_min[run_offsets[:-1][np.diff(run_offsets) >= MIN_WINS]]
    return selected[selected < rank_keys[NUM_ENTROPY_CLASSES]] % 2**32 - (WINDOW - 1)


def _build_bloom_filter_chains(texts: ArrowColumn, rank_keys: np.ndarray) -> pa.Array:
    data, offsets = arrays.to_byte_buffer(texts)
    lengths = np.diff(offsets)
    short_text_starts = offsets[:-1][(lengths > 0) & (lengths < WINDOW)]
    starts = np.sort(
        np.concatenate(
            [_select_feature_offsets(data, offsets, rank_keys), short_text_starts]
        )
    )
    row_idx = np.searchsorted(offsets, starts, side="right") - 1
    hashes = arrays.hash_ranges(
        data, starts, np.minimum(starts + WINDOW, offsets[row_idx + 1])
    )
    unique_idx = np.sort(
        np.unique(arrays.salt_hashes(hashes, row_idx), return_index=True)[1]
    )
    row_idx = row_idx[unique_idx]
    hashes = hashes[unique_idx]

    feature_counts = np.bincount(row_idx, minlength=len(lengths))
    chain_offsets = arrays.lengths_to_offsets(-(-feature_counts // FEATURES_PER_FILTER))
    feature_idx = (
        np.arange(len(row_idx)) - arrays.lengths_to_offsets(feature_counts)[row_idx]
    )
    filter_starts = (
        chain_offsets[row_idx] + feature_idx // FEATURES_PER_FILTER
    ) * FILTER_BITS
    bits = np.zeros(chain_offsets[-1] * FILTER_BITS, bool)
    for _ in range(BITS_PER_FEATURE):
        hashes, bit_idx = np.divmod(hashes, FILTER_BITS)
        bits[filter_starts + bit_idx.view(np.int64)] = True
    return arrays.to_binary_array(np.packbits(bits), chain_offsets * (FILTER_BITS // 8))


def _unpack_bloom_filters(digests: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.to_byte_buffer(digests)
    return data.view(np.uint64).reshape(-1, FILTER_BITS // 64), offsets // (
        FILTER_BITS // 8
    )


def _count_set_bits(filters: np.ndarray) -> np.ndarray:
    return np.bitwise_count(filters).sum(axis=1, dtype=float)


def _adjust_overlap_for_chance(
    overlap: np.ndarray, left_bits: np.ndarray, right_bits: np.ndarray
) -> np.ndarray:
    """Rescale two filters' overlap so that chance overlap is 0 and full overlap is unchanged."""
    expected = left_bits * right_bits / FILTER_BITS
    max_overlap = np.minimum(left_bits, right_bits)
    variance = expected * (1 - left_bits / FILTER_BITS) * (1 - right_bits / FILTER_BITS)
    cutoff = np.minimum(
        expected + CHANCE_OVERLAP_SIGMAS * np.sqrt(variance), max_overlap - 1
    )
    return max_overlap * (np.maximum(overlap - cutoff, 0) / (max_overlap - cutoff))
