"""Permutation importance (Breiman 2001): the drop in performance when a feature is permuted."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.model import leaf_masks
from ebbtide.model.boosting import Booster
from ebbtide.operators.metrics import compute_ranking_metrics
from ebbtide.operators.ordering import GlobalOrder
from ebbtide.operators.series import VIEWS_SERIES, SeriesColumns
from ebbtide.operators.splits import DEFAULT_SEED
from ebbtide.sources.tables import create_small_df

# Pickle by value so executors need NumPy and PyArrow, but not this package.
cloudpickle.register_pickle_by_value(leaf_masks)

IMPORTANCE_SCHEMA = "feature string, rows_scored bigint, baseline_ap double, permuted_ap double, importance double"
_UNSHUFFLED = -1


def with_permuted_values(
    df: DataFrame,
    columns: Sequence[str],
    seed: int = DEFAULT_SEED,
    series: SeriesColumns = VIEWS_SERIES,
) -> DataFrame:
    """Add ``donor``, a struct of ``columns`` from a random row, using each row exactly once.

    Rows are numbered in two independent random orders, which are joined on the row number.
    """
    target_df = GlobalOrder.shuffled(df, series.identity, seed).numbered("_position")
    source_df = GlobalOrder.shuffled(df, series.identity, seed + 1).numbered(
        "_position"
    )
    permuted_df = source_df.select("_position", F.struct(*columns).alias("donor"))
    return target_df.join(permuted_df, "_position").drop("_position")


def score_variants(
    booster: Booster, df: DataFrame, feature_indices: Sequence[int]
) -> DataFrame:
    """Return ``churn`` and ``risk_score`` per row, for the baseline and each permuted feature.

    ``variant`` is the index of the feature taken from ``donor``, or -1 for the baseline.
    """
    masks = leaf_masks.LeafMasks(
        booster.trees, list(map(booster.thresholds, booster.features))
    )

    @F.arrow_udf("array<double>")
    def predict_log_odds(original: pa.Array, permuted: pa.Array) -> pa.Array:
        columns = (
            [field.to_numpy() for field in struct.flatten()]
            for struct in (original, permuted)
        )
        log_odds = masks.exchanged_log_odds(*columns, feature_indices)
        log_odds_per_row = pa.FixedSizeListArray.from_arrays(
            log_odds.ravel(), log_odds.shape[1]
        )
        return log_odds_per_row.cast(pa.list_(pa.float64()))

    scored_df = df.select(
        "churn",
        predict_log_odds(F.struct(*booster.features), "donor").alias("variants"),
    )
    return scored_df.select(
        "churn", F.posexplode("variants").alias("place", "log_odds")
    ).select(
        F.lit([_UNSHUFFLED, *feature_indices])[F.col("place")].alias("variant"),
        "churn",
        (1 / (1 + F.exp(-F.col("log_odds")))).alias("risk_score"),
    )


def permutation_importance(
    booster: Booster,
    labelled_df: DataFrame,
    seed: int = DEFAULT_SEED,
    series: SeriesColumns = VIEWS_SERIES,
) -> DataFrame:
    """Compute the drop in average precision when each feature is permuted across all rows.

    All variants are scored in one pass. Features that no tree uses need no variant, since
    permuting them cannot change any score.
    """
    features = booster.features
    used_indices = [
        idx for idx, name in enumerate(features) if booster.thresholds(name)
    ]
    variants_df = score_variants(
        booster, with_permuted_values(labelled_df, features, seed, series), used_indices
    )
    metrics = compute_ranking_metrics(variants_df, by=["variant"]).collect()
    ap_by_variant = {row.variant: row.average_precision for row in metrics}
    if ap_by_variant.get(_UNSHUFFLED) is None:
        raise ValueError("average precision needs at least one churn row")
    baseline_ap = ap_by_variant[_UNSHUFFLED]
    rows = [
        {
            "feature": name,
            "rows_scored": metrics[0].row_count,
            "baseline_ap": baseline_ap,
            "permuted_ap": ap_by_variant.get(idx, baseline_ap),
            "importance": baseline_ap - ap_by_variant.get(idx, baseline_ap),
        }
        for idx, name in enumerate(features)
    ]
    return create_small_df(labelled_df.sparkSession, rows, IMPORTANCE_SCHEMA)
