"""Weighted source mixing, implemented with DataFrame operations only.

1. Compute a target word count for each source from its weight and the epoch limit.
2. Shuffle each source's documents and repeat that order for as many epochs as the target needs.
   Split this stream into blocks of equal word count, giving the source an exact block quota.
3. Distribute the quotas across shards with a splitting tree (:mod:`ebbtide.llm.splitting_tree`).
4. Assign each shard a range of the permuted blocks and shuffle the documents within the shard.

All randomness comes from hashing the seed with an id, so results are deterministic across reruns,
retries and partitionings. No step needs a whole source in a single task, and only ids and sizes
are shuffled until :func:`apply_mix`.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.functions.columns import constant_array, sum_or_zero
from ebbtide.llm.corpus import word_count
from ebbtide.llm.splitting_tree import split_quotas
from ebbtide.operators.ordering import GlobalOrder
from ebbtide.sources.scratch import (
    broadcast_if_small,
    stored,
    materialize_with_aggregate,
)

MIN_SHARDS = 32
WORDS_PER_SHARD = 2**24
# Sources are hashed into this many strata to bound the size of a tree node. Blocks in the same
# stratum are permuted together, so per-source counts are still multivariate hypergeometric.
STRATA = 512


@dataclass(frozen=True)
class MixSettings:
    """Configuration for a source mix.

    The word budget is ``share`` times the corpus word count, and each document appears at most
    ``max_epochs`` times. ``shards`` defaults to one per ``WORDS_PER_SHARD`` words, with a minimum
    of ``MIN_SHARDS``.
    """

    share: float = 1.0
    max_epochs: int = 3
    shards: int | None = None
    block_words: int = 2048
    seed: int = 0


DEFAULT_SETTINGS = MixSettings()


@dataclass(frozen=True)
class MixPlan:
    """Materialized document sizes, source targets, and the shard and position of each copy."""

    sizes: DataFrame
    targets: DataFrame
    copies: DataFrame

    def ledger(self) -> DataFrame:
        """Summarize the mix with one row per document.

        Includes ``size``, ``source_size``, ``target``, ``taken`` (words sampled) and ``copies``.
        """
        copy_counts = self.copies.groupBy("document").agg(F.count("*").alias("copies"))
        n_copies = F.coalesce("copies", F.lit(0))
        return (
            self.sizes.join(copy_counts, "document", "left")
            .join(self.targets, "source_key")
            .select(
                *("document.doc_id", "size", "source_size", "target"),
                (n_copies * F.col("size")).alias("taken"),
                "document.source",
                n_copies.alias("copies"),
            )
        )


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` in round-robin order.

    Sources are sorted by code point, nulls last.
    """
    sources = docs.select("source", _source_sort_key()).distinct()
    ranked = GlobalOrder.by_value(sources, "source_key").numbered("rank")
    weight = F.get(
        constant_array(cycle, "double"), (F.col("rank") % len(cycle)).cast("int")
    )
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = DEFAULT_SETTINGS
) -> MixPlan:
    """Compute how many copies of each document to include, and each copy's shard and position.

    ``weights`` has ``source`` and ``weight`` columns. Weights for the same source are summed, and
    sources without a positive weight are excluded. Null is treated as a regular source. Documents
    are never split, so a source can miss its target by up to half a document. Documents with null
    text or no words are never sampled. Rows with the same source and id count as one document.
    Other columns are ignored.
    """
    sizes, total_words = materialize_with_aggregate(
        docs.select(
            _document_join_key(), _source_sort_key(), word_count("text").alias("size")
        )
        .groupBy("document", "source_key")
        .agg(F.sum("size").alias("size")),
        sum_or_zero("size"),
    )
    budget = settings.share * total_words
    shards = settings.shards or max(MIN_SHARDS, math.ceil(budget / WORDS_PER_SHARD))
    targets = _allocate_budget(sizes, weights, budget, settings.max_epochs)
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(F.lit(settings.seed), "epoch", "document"), "epoch", "document"
    )
    copies = (
        _copies(sizes, targets, settings)
        .join(_assign_block_shards(targets, shards, settings), ["source_key", "block"])
        .select(
            "document",
            "epoch",
            "shard",
            (F.row_number().over(shard_window) - 1).alias("position"),
        )
    )
    return MixPlan(sizes, targets, stored(copies))


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return each input row once per planned copy, partitioned by shard and sorted by position."""
    return (
        docs.select(_document_join_key(), F.struct("*").alias("row"))
        .join(plan.copies, "document")
        .repartition("shard")
        .sortWithinPartitions("shard", "position")
        .select("row.*")
    )


def _document_join_key() -> Column:
    """Build a null-safe join key. Null struct fields compare equal, so joins keep those rows."""
    return F.struct("source", "doc_id").alias("document")


def _source_sort_key() -> Column:
    """Build a non-null string key that sorts in source order, nulls last."""
    return F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1")).alias("source_key")


def _allocate_budget(
    sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the word budget by weight, redistributing the excess from capped sources."""
    source_weights = weights.groupBy(_source_sort_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = stored(
        sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "source_key", "left")
    )
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.col("source_size") * max_epochs
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = weight * words_per_weight > cap
        n_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            sum_or_zero(F.when(is_capped, cap)),
            sum_or_zero(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            break
        words_per_weight = max(
            words_per_weight, (budget - capped_words) / uncapped_weight
        )
        prev_n_capped = n_capped
    target = F.least(weight * words_per_weight, cap.cast("double")).alias("target")
    return broadcast_if_small(sources.select("source_key", "source_size", target))


def _copies(sizes: DataFrame, targets: DataFrame, settings: MixSettings) -> DataFrame:
    """Return copies whose midpoint offset is below the source target, with the midpoint's block."""
    non_empty_docs = sizes.filter("size > 0")
    order = GlobalOrder.shuffled(
        non_empty_docs, ["document"], settings.seed, by=["source_key"]
    )
    midpoint = (
        F.col("epoch") * F.col("source_size")
        + F.col("running_size")
        - F.col("size") / 2
    )
    return (
        order.accumulate(["size"])
        .join(targets, "source_key")
        .withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(settings.max_epochs - 1)))
        )
        .filter(midpoint < F.col("target"))
        .withColumn("block", F.floor(midpoint / settings.block_words))
    )


def _assign_block_shards(
    targets: DataFrame, shards: int, settings: MixSettings
) -> DataFrame:
    """Assign a ``shard`` to every ``block`` of every source."""
    quotas = targets.filter("target > 0").select(
        "source_key",
        F.pmod(F.xxhash64("source_key"), F.lit(STRATA)).alias("stratum"),
        F.lit(0).cast("long").alias("first"),
        F.ceil(F.col("target") / settings.block_words).alias("count"),
    )
    blocks = _explode_ranges(quotas, "block")
    permuted = GlobalOrder.shuffled(
        blocks, ["source_key", "block"], settings.seed, ["stratum"]
    )
    stratum_quotas = quotas.groupBy("stratum").agg(F.sum("count").alias("count"))
    shard_by_rank = _explode_ranges(
        split_quotas(stratum_quotas, shards, settings.seed), "rank"
    )
    assignments = permuted.numbered("rank").join(shard_by_rank, ["stratum", "rank"])
    return assignments.select("source_key", "block", "shard")


def _explode_ranges(ranges: DataFrame, name: str, stride: int = 256) -> DataFrame:
    """Explode each range into ``count`` rows numbered from ``first``.

    Long ranges are chunked and repartitioned to spread the work across tasks.
    """
    last = F.col("first") + F.col("count") - 1
    n_partitions = ranges.sparkSession.sparkContext.defaultParallelism
    return (
        ranges.withColumn(name, F.explode(F.sequence("first", last, F.lit(stride))))
        .repartition(n_partitions, "stratum", name)
        .withColumn(
            name, F.explode(F.sequence(name, F.least(F.col(name) + stride - 1, last)))
        )
        .drop("first", "count")
    )
