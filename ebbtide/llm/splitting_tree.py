"""Distribute exact quotas across shards as a uniform random shuffle would, using only Spark SQL.

Each tree node holds a range of shards and a block quota per stratum. The left child gets half the
shards and samples its proportion of the blocks without replacement, which is one multivariate
hypergeometric draw. The right child gets the remainder. As a result, quotas sum exactly at every
level, shard sizes differ by at most one block, and nodes are split independently.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.columns import floor_div, let
from ebbtide.llm.corpus import deterministic_uniform

# Tail cutoff: outcomes more than _REACH * (stddev + 1) from the mean have negligible probability
# at double precision.
_REACH = 9
_LEVELS_PER_STAGE = 7


def split_quotas(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Split each ``stratum``'s block ``count`` across shards. All strata must fit in one row.

    Returns ``shard``, ``stratum``, ``first`` and ``count``: disjoint ranges of zero-based block
    indices that cover each stratum.
    """
    full_range = _range_struct(
        F.col("stratum"), F.lit(0).cast("long"), F.col("count").cast("long")
    )
    nodes = quotas.filter(F.col("count") > 0).agg(
        F.lit(0).alias("shard"),
        F.lit(n_shards).alias("shards"),
        F.sort_array(F.collect_list(full_range)).alias("ranges"),
    )
    children = _split_node(seed)
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = nodes.select(F.inline(children)).filter(F.size("ranges") > 0)
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                quotas.sparkSession.sparkContext.defaultParallelism, "shard"
            )
    return nodes.select("shard", F.inline("ranges"))


def sample_hypergeometric(
    total: Column, successes: Column, draws: Column, key: Column
) -> Column:
    """Sample the number of successes in ``draws`` draws without replacement, seeded by ``key``.

    The population has ``total`` items, of which ``successes`` count as a success. Uses single-pass
    weighted reservoir sampling: each outcome's weight is derived from the previous one, and the
    outcome replaces the current choice with probability weight / cumulative weight.
    """
    success_rate = successes / F.greatest(total, F.lit(1))
    mean = draws * success_rate
    variance = (
        mean * (1 - success_rate) * (total - draws) / F.greatest(total - 1, F.lit(1))
    )
    tail_cutoff = _REACH * (1 + F.sqrt(variance))
    lower_bound = F.greatest(
        F.lit(0), draws + successes - total, F.floor(mean - tail_cutoff)
    )
    upper_bound = F.least(successes, draws, F.ceil(mean + tail_cutoff))

    def make_state(weight: Column, cumulative_weight: Column, choice: Column) -> Column:
        return F.struct(
            weight.alias("weight"),
            cumulative_weight.alias("seen"),
            choice.alias("choice"),
        )

    def update_reservoir(acc: Column, k: Column) -> Column:
        cumulative_weight = acc["seen"] + acc["weight"]
        is_chosen = deterministic_uniform(0, key, k) * cumulative_weight < acc["weight"]
        pmf_ratio = (
            (successes - k)
            / (k + 1)
            * (draws - k)
            / (total - successes - draws + k + 1)
        )
        choice = F.when(is_chosen, k).otherwise(acc["choice"])
        return make_state(acc["weight"] * pmf_ratio, cumulative_weight, choice)

    initial_state = make_state(F.lit(1.0), F.lit(0.0), lower_bound)
    return F.aggregate(
        F.sequence(lower_bound, upper_bound), initial_state, update_reservoir
    )["choice"]


def _range_struct(stratum: Column, first: Column, count: Column) -> Column:
    return F.struct(
        stratum.alias("stratum"), first.alias("first"), count.alias("count")
    )


def _split_node(seed: int) -> Column:
    """Split a node into two children. A single-shard node passes all blocks to its right child."""
    shard = F.col("shard")
    n_shards = F.col("shards")
    n_left_shards = F.shiftright("shards", 1)

    def make_state(total: Column, draws: Column, left_counts: Column) -> Column:
        return F.struct(
            total.alias("total"), draws.alias("draws"), left_counts.alias("taken")
        )

    def sample_stratum(acc: Column, quota: Column) -> Column:
        key = F.xxhash64(F.lit(seed), shard, n_shards, quota["stratum"])
        return let(
            sample_hypergeometric(acc["total"], quota["count"], acc["draws"], key),
            lambda n_sampled: make_state(
                acc["total"] - quota["count"],
                acc["draws"] - n_sampled,
                F.array_append(acc["taken"], n_sampled),
            ),
        )

    def make_node(first_shard: Column, shard_count: Column, ranges: Column) -> Column:
        non_empty_ranges = F.filter(ranges, lambda quota: quota["count"] > 0)
        return F.struct(
            first_shard.alias("shard"),
            shard_count.alias("shards"),
            non_empty_ranges.alias("ranges"),
        )

    def make_children(left_counts: Column) -> Column:
        left_ranges = F.zip_with(
            "ranges",
            left_counts,
            lambda q, n: _range_struct(q["stratum"], q["first"], n),
        )
        right_ranges = F.zip_with(
            "ranges",
            left_counts,
            lambda q, n: _range_struct(q["stratum"], q["first"] + n, q["count"] - n),
        )
        return F.array(
            make_node(shard, n_left_shards, left_ranges),
            make_node(shard + n_left_shards, n_shards - n_left_shards, right_ranges),
        )

    n_blocks = F.aggregate(
        "ranges", F.lit(0).cast("long"), lambda acc, quota: acc + quota["count"]
    )
    initial_state = make_state(
        n_blocks,
        floor_div(n_blocks * n_left_shards, n_shards),
        F.array().cast("array<bigint>"),
    )
    return let(
        F.aggregate("ranges", initial_state, sample_stratum)["taken"], make_children
    )
