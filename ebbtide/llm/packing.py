"""Pack document pieces into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, documents and attention cost. With intra-document
attention, that cost is the sum of squared piece lengths. Pieces are packed longest first. Each goes
to the feasible sequence that minimizes the weighted norm of the residual capacities after
placement (Panigrahy et al. 2011).

Best-fit is sequential, so pieces are hash-partitioned into pools of a few thousand that are packed
independently. Each pool follows the corpus's length distribution and leaves about one partially
filled sequence.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.dealing import assign_hash_buckets
from ebbtide.llm.tokenizing import MAX_TOKENS
from ebbtide.sources.scratch import materialize_with_aggregate

POOL_PIECES = 4096
_IDS_PER_POOL = 2**24


@dataclass(frozen=True)
class Capacity:
    """Per-sequence limits and the weight of each residual capacity in the best-fit norm.

    ``attention`` is a fraction of the cost of a single full-length piece. At 1 it only affects
    scoring. Below 1 it is also a hard limit, and a piece that exceeds it gets its own sequence.

    Duplicate pieces, such as those from multiple epochs of a mix, are packed consecutively and
    would usually share a sequence. Up to ``copies_apart`` consecutive duplicates are assigned to
    different sequences.
    """

    tokens: int = MAX_TOKENS
    documents: int = 128
    attention: float = 1.0
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    copies_apart: int = 1

    def limits(self) -> np.ndarray:
        """Return the token, document and attention limits as integers."""
        return np.array(
            [self.tokens, self.documents, max(1, int(self.attention * self.tokens**2))]
        )


DEFAULT_CAPACITY = Capacity()


def pack_pieces(
    pieces: DataFrame,
    capacity: Capacity = DEFAULT_CAPACITY,
    pool_size: int = POOL_PIECES,
) -> DataFrame:
    """Assign ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    All rows are packed, including duplicates, and other columns are preserved. A null length
    counts as 0. A negative length or one above the token limit fails the job. Sequence ids are
    unique but not consecutive.
    """

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("length", "descending"), ("draw", "ascending")])
        sequence_ids, offsets = pack_best_fit(
            pool["length"].to_numpy(), capacity, pool["draw"].to_numpy()
        )
        sequence_ids += pool["pool"][0].as_py() * _IDS_PER_POOL
        return pa.table(
            {"row": pool["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    pools = _assign_pools(pieces.drop("sequence_id", "offset"), pool_size)
    schema = pools.select("row").schema.toDDL() + ", sequence_id bigint, offset bigint"
    packed = pools.groupBy("pool").applyInArrow(pack_pool, schema)
    return packed.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per sequence, with ``ids``, ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: Capacity, piece_keys: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in the given order and return their sequence ids and offsets.

    Adjacent pieces with equal ``piece_keys`` are treated as duplicates.
    """
    if np.any((lengths < 0) | (lengths > capacity.tokens)):
        raise ValueError(f"a piece must have from 0 to {capacity.tokens} tokens")
    limits = capacity.limits()
    scales = np.array(capacity.weights) / limits.astype(float) ** 2
    demands = np.minimum(
        np.column_stack([lengths, np.ones_like(lengths), lengths**2]), limits
    )
    residuals = np.repeat(limits[:, None], len(lengths), axis=1)
    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    n_sequences = 0
    for piece_idx, demand in enumerate(demands):
        candidates = np.flatnonzero(residuals[0, :n_sequences] >= demand[0])
        remaining = residuals[:, candidates] - demand[:, None]
        fits = (remaining >= 0).all(axis=0)
        for prev_idx in range(max(piece_idx - capacity.copies_apart + 1, 0), piece_idx):
            if piece_keys is not None and piece_keys[prev_idx] == piece_keys[piece_idx]:
                fits &= candidates != sequence_ids[prev_idx]
        if fits.any():
            norms = scales @ np.square(remaining, dtype=float)
            sequence_id = candidates[np.where(fits, norms, np.inf).argmin()]
        else:
            sequence_id = n_sequences
            n_sequences = n_sequences + 1
        sequence_ids[piece_idx], offsets[piece_idx] = (
            sequence_id,
            limits[0] - residuals[0, sequence_id],
        )
        residuals[:, sequence_id] -= demand
    return sequence_ids, offsets


def _assign_pools(pieces: DataFrame, pool_size: int) -> DataFrame:
    """Materialize the pieces to avoid recomputation, then hash each into a ``pool``."""
    wrapped = pieces.select(
        F.struct("*").alias("row"),
        F.coalesce(F.col("length").cast("long"), F.lit(0)).alias("length"),
        F.xxhash64("doc_id", "piece").alias("draw"),
    )
    materialized, n_pieces = materialize_with_aggregate(wrapped, F.count("*"))
    n_pools = max(1, -(-n_pieces // pool_size))
    return assign_hash_buckets(
        materialized, "pool", n_pools, F.col("draw"), F.lit(1), pool_size
    )
