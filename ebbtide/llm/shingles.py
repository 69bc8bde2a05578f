"""Word shingle sets and the per-document profiles used by the similarity join."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ebbtide.llm import arrays, counting
from ebbtide.llm.arrays import ArrowColumn
from ebbtide.llm.counting import KeySpace, get_corpus_counts
from ebbtide.llm.words import WordIndex

PARITY_WORDS = 4
# Counter collisions overestimate shingle frequencies but never cause a missed match.
_COUNTERS_PER_BYTE = 16
_PROFILE_SCHEMA = (
    "doc_id bigint, text_hash bigint, size bigint, digest binary, n_lone bigint, slack bigint, "
    "prefix array<bigint>, list_entries double, parity array<bigint>, text string"
)


@dataclass(frozen=True)
class SimilaritySettings:
    """Two texts match if the Jaccard similarity of their shingle sets is at least ``percent``%.

    A shingle is ``shingle_words`` consecutive words, with ASCII letters lowercased. A shorter text
    has a single shingle of all its words. A text with no words has no shingles and never matches.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the percentage must be from 1 to 100"
            )

    def shingles(self, texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of each distinct shingle in each text."""
        words = WordIndex(pc.ascii_lower(texts))
        size = self.shingle_words
        is_short = (words.counts > 0) & (words.counts < size)
        ends = np.sort(
            np.concatenate([words.window_ends(size), words.bounds[1:][is_short] - 1])
        )
        ends, hashes = words.once_per_text(size, ends)
        return words.owners[ends], hashes


def verified_overlap(
    left: Column | str, right: Column | str, similarity: SimilaritySettings
) -> Column:
    """Return the intersection size of two texts' full shingle sets if they match, otherwise 0."""

    def compute_chunk_overlap(
        left_texts: pa.Array, right_texts: pa.Array
    ) -> np.ndarray:
        text_indices, hashes = similarity.shingles(
            pa.concat_arrays([left_texts, right_texts])
        )
        pair_indices = text_indices % max(len(left_texts), 1)
        _, distinct_indices = arrays.group(arrays.salt_hashes(hashes, pair_indices))
        union_sizes = np.bincount(
            pair_indices[distinct_indices], minlength=len(left_texts)
        )
        intersection_sizes = (
            np.bincount(pair_indices, minlength=len(left_texts)) - union_sizes
        )
        return intersection_sizes * (
            100 * intersection_sizes >= similarity.percent * union_sizes
        )

    @F.arrow_udf(LongType())
    def overlap(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        overlaps = [
            compute_chunk_overlap(left_texts[chunk], right_texts[chunk])
            for chunk in arrays.iter_chunk_slices(left_texts)
        ]
        return pa.array(np.concatenate(overlaps))

    return overlap(left, right)


def profile_sets(
    docs: DataFrame, similarity: SimilaritySettings, block_bytes: int | None
) -> DataFrame:
    """Build a shingle set profile for each row of ``doc_id``, ``text_hash`` and ``text``.

    Shingles are sorted by ascending document frequency.

    - ``size``, ``digest``: the shingle count and a 128-bit order-independent hash of the set.
    - ``slack``: the maximum number of these shingles that a matching document can be missing.
    - ``n_lone``: the number of shingles unique to this document. These sort first.
    - ``prefix``: the non-unique shingles among the first ``slack + 2``. It contains the two rarest
      shingles shared with any matching document.
    - ``list_entries``: the total occurrences of the prefix shingles in other documents.
    - ``parity``: a bitmap in which each shingle flips one bit. The Hamming distance between two
      bitmaps is a lower bound on the size of the sets' symmetric difference.

    A set with ``n_lone > slack`` cannot match, so it gets an empty prefix and null ``text``.
    """
    blocks = counting.deal_blocks(docs, block_bytes)
    key_space = KeySpace(blocks.count, _COUNTERS_PER_BYTE * blocks.mean_bytes)

    def profile_block(block: pa.Table, lookups: pa.Table) -> pa.Table:
        text_indices, hashes = similarity.shingles(block["text"])
        doc_freqs = get_corpus_counts(hashes, lookups, 0, key_space)
        n_rows = block.num_rows
        sizes = np.bincount(text_indices, minlength=n_rows)
        slack = sizes * (100 - similarity.percent) // 100
        n_singletons = np.bincount(text_indices[doc_freqs == 0], minlength=n_rows)
        is_candidate = (sizes > 0) & (n_singletons <= slack)

        shared = np.flatnonzero(is_candidate[text_indices] & (doc_freqs > 0))
        shared = shared[
            np.lexsort((hashes[shared], doc_freqs[shared], text_indices[shared]))
        ]
        row_starts = np.searchsorted(text_indices[shared], np.arange(n_rows))
        prefix = shared[
            np.arange(len(shared))
            < (row_starts + slack + 2 - n_singletons)[text_indices[shared]]
        ]
        prefix_offsets = np.searchsorted(text_indices[prefix], np.arange(n_rows + 1))
        columns = {
            "doc_id": block["doc_id"],
            "text_hash": block["text_hash"],
            "size": sizes,
            "digest": _compute_set_digests(text_indices, hashes, n_rows),
            "n_lone": n_singletons,
            "slack": slack,
            "prefix": arrays.to_list_array(
                hashes[prefix].view(np.int64), prefix_offsets
            ),
            "list_entries": np.bincount(
                text_indices[prefix], doc_freqs[prefix] - 1, n_rows
            ).astype(float),
            "parity": _compute_parity_bitmaps(text_indices, hashes, n_rows),
            "text": pc.if_else(is_candidate, block["text"], None),
        }
        return pa.table(columns)

    block_counts = counting.count_hashes_by_block(
        blocks, lambda block: similarity.shingles(block["text"])[1:], key_space
    )
    lookups = counting.lookup_counts(
        block_counts, counting.merge(block_counts, min_count=2)
    )
    return counting.apply_with_lookups(blocks, lookups, profile_block, _PROFILE_SCHEMA)


def _compute_set_digests(
    text_indices: np.ndarray, hashes: np.ndarray, n_rows: int
) -> pa.Array:
    sums = np.zeros(2 * n_rows, np.uint64)
    np.add.at(sums, 2 * text_indices, hashes)
    np.add.at(sums, 2 * text_indices + 1, arrays.mix64(hashes))
    return arrays.to_binary_array(sums, np.arange(0, len(sums) + 1, 2))


def _compute_parity_bitmaps(
    text_indices: np.ndarray, hashes: np.ndarray, n_rows: int
) -> pa.Array:
    bitmaps = np.zeros(PARITY_WORDS * n_rows, np.uint64)
    positions = (
        PARITY_WORDS * text_indices + (hashes >> 40).astype(np.int32) % PARITY_WORDS
    )
    np.bitwise_xor.at(bitmaps, positions, 1 << (hashes & 63))
    return arrays.to_list_array(
        bitmaps.view(np.int64), np.arange(0, len(bitmaps) + 1, PARITY_WORDS)
    )
