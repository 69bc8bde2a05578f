"""Seeded sampling for training: bin boundaries, per-tree rows and per-node features.

All three use Spark's own random generators, seeded the same way as in ``GBTClassifier``, so a
seed gives the same samples whether training on individual rows or on aggregated cells.
"""

import math
from functools import lru_cache
from itertools import batched

import numpy as np
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_ROWS_FOR_CUTS = 10_000


def compute_bin_cuts(
    df: DataFrame,
    pos_count: int,
    neg_count: int,
    churn_weight: float,
    max_bins: int,
    seed: int,
) -> list[np.ndarray]:
    """Compute weighted quantiles for each feature column. The last column must be the label.

    Quantiles are estimated from a sample of bounded size.
    """
    spark = df.sparkSession
    fraction = min(1.0, max(max_bins**2, MIN_ROWS_FOR_CUTS) / (pos_count + neg_count))
    if fraction < 1:
        sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
            seed
        ).nextInt()
        sample_rdd = df._jdf.javaRDD().sample(False, fraction, sample_seed)
        df = DataFrame(
            spark._jsparkSession.createDataFrame(sample_rdd, df._jdf.schema()), spark
        )
    *features, label = (
        column.to_numpy().astype(float) for column in df.toArrow().columns
    )
    weights = np.where(label == 1, churn_weight, 1.0)
    total_weight = fraction * (neg_count + churn_weight * pos_count)
    return [
        _weighted_quantiles(
            values, weights, total_weight, min(max_bins, pos_count + neg_count)
        )
        for values in features
    ]


def build_subsample_masks(rounds: int, fraction: float, seed: int) -> list[Column]:
    """Build bitmask columns of eight rounds each, with a bit set if that round samples the row."""
    sample_flags = (
        (F.rand(seed + round_idx + 1) < fraction).cast("int")
        for round_idx in range(rounds)
    )
    return [
        sum(map(F.shiftleft, byte_flags, range(8)))
        for byte_flags in batched(sample_flags, 8)
    ]


@lru_cache(maxsize=4096)
def feature_draws(
    context: SparkContext, nodes: int, features: int, fraction: float, seed: int
) -> list[list[int]]:
    """Reservoir-sample the candidate split features for each of a tree's first ``nodes`` nodes."""
    subset_size = math.ceil(fraction * features)
    seed_rng = context._jvm.java.util.Random(seed)
    uniform_rng = getattr(
        context._jvm, "org.apache.spark.mllib.random.UniformGenerator"
    )()
    subsets = [list(range(subset_size)) for _ in range(nodes)]
    for subset in subsets:
        uniform_rng.setSeed(seed_rng.nextLong())
        for feature in range(subset_size, features):
            if (slot := int(uniform_rng.nextValue() * (feature + 1))) < subset_size:
                subset[slot] = feature
    return subsets


def _weighted_quantiles(
    values: np.ndarray, weights: np.ndarray, total_weight: float, num_bins: int
) -> np.ndarray:
    """Return cuts at midpoints between values. Zero gets the rest of the expected ``total_weight``."""
    values, weights = values[values != 0], weights[values != 0]
    if (zero_weight := total_weight - math.fsum(weights)) > 100 * np.finfo(
        float
    ).eps * len(values):
        values = np.append(values, 0.0)
        weights = np.append(weights, zero_weight)
    distinct_values, inverse_indices = np.unique(values, return_inverse=True)
    midpoints = (distinct_values[:-1] + distinct_values[1:]) / 2
    if len(midpoints) < num_bins:
        return midpoints
    cum_weights = np.bincount(inverse_indices, weights).cumsum()
    cuts = []
    target_weight = total_weight / num_bins
    for midpoint, cum_weight, next_cum_weight in zip(
        midpoints, cum_weights[:-1], cum_weights[1:], strict=True
    ):
        if abs(cum_weight - target_weight) < abs(next_cum_weight - target_weight):
            cuts.append(midpoint)
            target_weight += total_weight / num_bins
    return np.array(cuts)
