"""Corpus-wide n-gram counts, stored in hash-partitioned tables.

A corpus has about as many distinct n-grams as words, so the counts are too large to collect or
broadcast, and one Spark row per n-gram would shuffle many times the size of the text. Instead:

1. :func:`count_hashes_by_block` counts the keys in each *block* of documents and splits them into
   *shards* (hash ranges). Each block and shard is packed into one row, at a few bytes per key.
2. :func:`merge` aggregates these partial counts by shard into the count table.
3. :func:`lookup_counts` joins partial counts to a count table on the shard, and
   :func:`apply_with_lookups` cogroups the results with the source documents.

Each block emits a key once regardless of its frequency, so hot keys cause no skew. Blocks and
shards are bounded in size and grow in number. Partitioning is derived from row hashes, so task
retries are deterministic. A table has independently counted *layers*, such as n-gram orders.
"""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.columns import sum_or_zero
from ebbtide.llm import arrays
from ebbtide.llm.corpus import null_to_empty
from ebbtide.llm.dealing import assign_hash_buckets

# A task needs about fifteen times a block's size as working memory.
MIN_BLOCK_BYTES = 12 * 2**20
MAX_BLOCK_BYTES = 128 * 2**20
MIN_BLOCKS = 12
# Below this many keys, Spark's per-row overhead outweighs the cost of the keys themselves.
KEYS_PER_ROW = 20
BYTES_PER_WORD = 7
_BYTES_PER_ROW = 64
_SHARD = ("layer", "shard")


@dataclass(frozen=True)
class Blocks:
    """Documents with a ``block`` column, the number of blocks, and their mean size in bytes."""

    rows: DataFrame
    count: int
    mean_bytes: int


@dataclass(frozen=True)
class KeySpace:
    """The key space of one layer: ``shards`` consecutive ranges of ``span`` keys each."""

    shards: int
    span: int

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Map each hash to its key in the count table."""
        return hashes % (self.shards * self.span)


def choose_block_bytes(corpus_bytes: int) -> int:
    """Return the smallest block size, within bounds, that yields ``KEYS_PER_ROW`` keys per row.

    There are as many shards as blocks, so with a fixed block size the number of partial count rows
    would grow quadratically with the corpus, until each held a single key.
    """
    target_bytes = math.isqrt(corpus_bytes * KEYS_PER_ROW * BYTES_PER_WORD)
    return min(max(target_bytes, MIN_BLOCK_BYTES), MAX_BLOCK_BYTES)


def deal_blocks(docs: DataFrame, block_bytes: int | None = None) -> Blocks:
    """Hash-partition documents into blocks by id and text. All query passes reuse this shuffle.

    ``block_bytes`` defaults to :func:`choose_block_bytes`; smaller values use less worker memory.
    """
    row_bytes = F.octet_length(null_to_empty("text")).cast("long") + _BYTES_PER_ROW
    total_bytes = docs.agg(sum_or_zero(row_bytes)).first()[0]
    block_bytes = block_bytes or choose_block_bytes(total_bytes)
    n_blocks = max(MIN_BLOCKS, -(-total_bytes // block_bytes))
    bucketed = assign_hash_buckets(
        docs, "block", n_blocks, F.xxhash64("doc_id", "text"), row_bytes, block_bytes
    )
    return Blocks(bucketed.repartition("block"), n_blocks, total_bytes // n_blocks + 1)


def count_hashes_by_block(
    blocks: Blocks,
    extract_hashes: Callable[[pa.Table], Iterable[np.ndarray]],
    key_space: KeySpace,
) -> DataFrame:
    """Compute partial counts per block. ``extract_hashes`` returns one hash array per layer."""

    def count_block(docs: pa.Table) -> pa.Table:
        tables = []
        for layer, hashes in enumerate(extract_hashes(docs)):
            keys, counts = np.unique(key_space.keys(hashes), return_counts=True)
            offsets = arrays.get_run_offsets(keys // key_space.span)
            shards = (keys[offsets[:-1]] // key_space.span).astype(np.int32)
            columns = {
                "block": pa.repeat(docs["block"][0], len(shards)),
                "layer": np.full_like(shards, layer),
                "shard": shards,
                "keys": arrays.pack_ascending(keys, offsets),
                "counts": arrays.pack(counts, offsets),
            }
            tables.append(pa.table(columns))
        return pa.concat_tables(tables)

    schema = "block int, layer int, shard int, keys binary, counts binary"
    return (
        blocks.rows.groupBy("block")
        .applyInArrow(count_block, schema)
        .repartition(*_SHARD)
    )


def merge(partial_counts: DataFrame, min_count: int = 1) -> DataFrame:
    """Sum partial counts into one row per shard, keeping keys seen at least ``min_count`` times."""

    def merge_shard(partials: pa.Table) -> pa.Table:
        keys, _ = arrays.unpack_ascending(partials["keys"])
        group_ids, unique_idx = arrays.group(keys)
        totals = np.zeros(len(unique_idx), np.uint64)
        np.add.at(totals, group_ids, arrays.unpack(partials["counts"])[0])
        frequent_idx = np.flatnonzero(totals >= min_count)
        offsets = np.unique([0, len(frequent_idx)])
        return (
            partials.select(_SHARD)
            .slice(0, len(offsets) - 1)
            .append_column(
                "keys", arrays.pack_ascending(keys[unique_idx[frequent_idx]], offsets)
            )
            .append_column("counts", arrays.pack(totals[frequent_idx], offsets))
        )

    schema = "layer int, shard int, keys binary, counts binary"
    return partial_counts.groupBy(*_SHARD).applyInArrow(merge_shard, schema)


def lookup_counts(partial_counts: DataFrame, count_table: DataFrame) -> DataFrame:
    """Left-join partial counts to a count table, returning each key's count, or 0 if absent."""

    def lookup_shard(queries: pa.Table, shard: pa.Table) -> pa.Table:
        query_keys, offsets = arrays.unpack_ascending(queries["keys"])
        counts = np.zeros(len(query_keys), np.uint64)
        if shard.num_rows:
            keys, _ = arrays.unpack_ascending(shard["keys"])
            indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
            counts = arrays.unpack(shard["counts"])[0][indices] * (
                keys[indices] == query_keys
            )
        return queries.select(["block", *_SHARD]).append_column(
            "counts", arrays.pack(counts, offsets)
        )

    cogrouped = partial_counts.groupBy(*_SHARD).cogroup(count_table.groupBy(*_SHARD))
    return cogrouped.applyInArrow(
        lookup_shard, "block int, layer int, shard int, counts binary"
    )


def apply_with_lookups(
    blocks: Blocks,
    lookups: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup documents and lookup results by block, and apply ``func`` to each group."""
    return (
        blocks.rows.groupBy("block")
        .cogroup(lookups.groupBy("block"))
        .applyInArrow(func, schema)
    )


def get_corpus_counts(
    hashes: np.ndarray, lookups: pa.Table, layer: int, key_space: KeySpace
) -> np.ndarray:
    """Return each hash's corpus count. ``hashes`` must be all the block's hashes for ``layer``."""
    sorted_lookups = lookups.filter(pc.equal(lookups["layer"], layer)).sort_by("shard")
    group_ids, _ = arrays.group(key_space.keys(hashes))
    return arrays.unpack(sorted_lookups["counts"])[0].view(np.int64)[group_ids]
