"""Tiled join for keys that may be skewed on both sides.

Adaptive query execution splits partitions by size in bytes. A key with 50,000 narrow rows on each
side is far below that threshold, but still gives a single task billions of pairs to evaluate.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.sources.scratch import broadcast_if_small

TILE_ROWS = 1024


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner join on ``keys``, splitting each key into tiles of about ``tile_rows`` rows per side.

    Each row is hashed to one salt bucket on its own side and replicated for every bucket on the
    other side, so each pair is matched exactly once. Both inputs are read more than once.
    """
    sides = {"_left": left, "_right": right}
    key_hash = F.xxhash64(*keys).alias("_key")
    tagged_dfs = [
        df.select(key_hash, F.lit(side).alias("side")) for side, df in sides.items()
    ]
    count_exprs = (
        F.ceil(F.count_if(F.col("side") == side) / tile_rows).alias(side)
        for side in sides
    )
    salt_counts_df = (
        tagged_dfs[0].union(tagged_dfs[1]).groupBy("_key").agg(*count_exprs)
    )
    salt_counts_df = salt_counts_df.filter(F.col("_left") * F.col("_right") > 1)
    if not salt_counts_df.count():
        return left.join(right, list(keys))
    salt_counts_df = broadcast_if_small(salt_counts_df)
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile_keys = [*keys, *sides]

    def salt_and_replicate(side: str, other_side: str) -> DataFrame:
        df = sides[side]
        return (
            df.select("*", key_hash)
            .join(salt_counts_df, "_key", "left")
            .fillna(1, list(sides))
            .withColumn(side, F.pmod(F.xxhash64(*df.columns), F.col(side)))
            .repartition(num_partitions, *keys, side)
            .withColumn(
                other_side, F.explode(F.sequence(F.lit(0), F.col(other_side) - 1))
            )
            .repartition(num_partitions, *tile_keys)
            .drop("_key")
        )

    salted_left_df = salt_and_replicate("_left", "_right")
    salted_right_df = salt_and_replicate("_right", "_left")
    return salted_left_df.join(salted_right_df.hint("merge"), tile_keys).drop(*sides)
