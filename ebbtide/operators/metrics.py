"""Exact evaluation curves and ranking metrics for churn scores.

Input rows have a ``risk_score`` and a 0/1 ``churn`` label. They are first aggregated to one row
per distinct score, so ties add no overhead. Scores are never rounded or binned.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.columns import floor_div, ratio_or, sum_or_zero
from ebbtide.operators.ordering import GlobalOrder
from ebbtide.operators.predictions import DEFAULT_THRESHOLD

# Added to the F1 denominator so that F1 is 0 when precision and recall are both 0.
F1_EPSILON = 1e-12


def filter_valid_scores(scored_df: DataFrame) -> DataFrame:
    """Keep rows with a score in [0, 1], dropping null and NaN scores."""
    return scored_df.filter(F.col("risk_score").between(0.0, 1.0))


def class_count_aggs() -> list[Column]:
    """Return aggregate expressions that count churn (``pos``) and non-churn (``neg``) rows."""
    churn = F.col("churn")
    return [F.count_if(churn == 1).alias("pos"), F.count_if(churn == 0).alias("neg")]


def count_classes_by_score(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``pos`` and ``neg`` rows per group and distinct score (aliased as ``threshold``)."""
    return scored_df.groupBy(*by, F.col("risk_score").alias("threshold")).agg(
        *class_count_aggs()
    )


def build_threshold_curve(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group and distinct score; see :func:`accumulate_counts` for the schema."""
    return accumulate_counts(count_classes_by_score(scored_df, by), by)


def accumulate_counts(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build a cumulative curve from the ``pos`` and ``neg`` counts at each ``threshold``.

    ``tp`` and ``fp`` count the rows at or above the threshold; ``total_pos`` and ``total_neg``
    are the group totals. The ``next_`` columns hold the values at the next lower threshold.
    """
    order = GlobalOrder.by_value(counts_df, "threshold", by=by, descending=True)
    curve_df = order.accumulate(sums=["pos", "neg"], peek=["threshold", "pos", "neg"])
    return curve_df.withColumnsRenamed({"running_pos": "tp", "running_neg": "fp"})


def _precision() -> Column:
    return F.try_divide("tp", F.col("tp") + F.col("fp"))


def ranking_metric_aggs() -> list[Column]:
    """Return curve aggregates: ``row_count``, ``churn_rows``, ``roc_auc``, ``average_precision``.

    ROC-AUC gives ties half credit and is null unless both classes are present. Average precision
    is the step-wise area under the precision-recall curve and is null if there are no churn rows.
    """
    # Cast to double because the pair count overflows a 64-bit integer at a few billion rows.
    pos = F.col("pos").cast("double")
    neg = F.col("neg").cast("double")
    concordant_pairs = F.sum(neg * (F.col("tp") - pos / 2))
    return [
        sum_or_zero(F.col("pos") + F.col("neg")).alias("row_count"),
        sum_or_zero("pos").alias("churn_rows"),
        F.try_divide(concordant_pairs, F.sum(pos) * F.sum(neg)).alias("roc_auc"),
        F.try_divide(F.sum(pos * _precision()), F.sum(pos)).alias("average_precision"),
    ]


def compute_ranking_metrics(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group with the metrics from :func:`ranking_metric_aggs`."""
    return build_threshold_curve(scored_df, by).groupBy(*by).agg(*ranking_metric_aggs())


def roc_auc(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ROC-AUC per group: the probability that a churn row outscores a non-churn row."""
    return compute_ranking_metrics(scored_df, by).select(*by, "roc_auc")


def average_precision(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute average precision per group: the mean of the precision at each churn row's score."""
    return compute_ranking_metrics(scored_df, by).select(*by, "average_precision")


def pr_curve(scored_df: DataFrame) -> DataFrame:
    """Return precision and recall per distinct score, plus an endpoint with a null threshold."""
    points_df = build_threshold_curve(scored_df).select(
        "threshold",
        "tp",
        "fp",
        _precision().alias("precision"),
        ratio_or("tp", "total_pos", 1.0).alias("recall"),
    )
    endpoint_df = scored_df.sparkSession.range(1).select(
        *map(F.lit, (None, 0, 0, 1.0, 0.0))
    )
    return points_df.union(endpoint_df)


def roc_curve(scored_df: DataFrame, drop_intermediate: bool = True) -> DataFrame:
    """Return true and false positive rates per threshold, plus the origin with a null threshold.

    ``drop_intermediate`` drops collinear points whose ``tp`` and ``fp`` increments equal those of
    the next point.
    """
    curve_df = build_threshold_curve(scored_df)
    if drop_intermediate:
        pos, neg = F.col("pos"), F.col("neg")
        is_max_threshold = (F.col("tp") == pos) & (F.col("fp") == neg)
        is_same_step = pos.eqNullSafe(F.col("next_pos")) & neg.eqNullSafe(
            F.col("next_neg")
        )
        curve_df = curve_df.filter(is_max_threshold | ~is_same_step)
    points_df = curve_df.select("threshold", "tp", "fp", "total_pos", "total_neg")
    origin_df = scored_df.agg(*class_count_aggs()).select(
        F.lit(None), F.lit(0), F.lit(0), "pos", "neg"
    )
    return points_df.union(origin_df).select(
        "threshold",
        "tp",
        "fp",
        F.try_divide("fp", "total_neg").alias("fpr"),
        F.try_divide("tp", "total_pos").alias("tpr"),
    )


def compute_cumulative_gains(scored_df: DataFrame, step_percent: int = 10) -> DataFrame:
    """Compute the churn captured by flagging the ``top_percent`` of scores, in equal steps.

    Rows tied at the cutoff score are also flagged. ``lift`` is the churn rate of the flagged rows
    divided by the overall churn rate.
    """
    flagged = F.col("tp") + F.col("fp")
    total = F.col("total_pos") + F.col("total_neg")

    def count_steps(row_count: Column) -> Column:
        return floor_div(100 * row_count, step_percent * total).cast("int")

    prev_step = count_steps(flagged - F.col("pos") - F.col("neg"))
    step = count_steps(flagged)
    recall = F.try_divide("tp", "total_pos")
    return (
        build_threshold_curve(scored_df)
        .withColumn(
            "step", F.explode(F.when(step > prev_step, F.sequence(prev_step + 1, step)))
        )
        .select(
            (F.col("step") * step_percent).alias("top_percent"),
            "threshold",
            flagged.alias("flagged_rows"),
            F.col("tp").alias("churn_rows"),
            recall.alias("recall"),
            (recall * total / flagged).alias("lift"),
        )
    )


def build_evaluation_report(scored_df: DataFrame) -> DataFrame:
    """Return one row: best F1, suggested threshold, confusion matrix, ROC-AUC, average precision.

    ``argmax_threshold`` is the lowest score that maximizes F1. The suggested ``threshold``, used
    for the confusion matrix, is the next lower distinct score, which favours recall.
    """
    precision = _precision()
    recall = ratio_or("tp", "total_pos", 0.0)
    candidate = F.struct(
        (2 * precision * recall / (precision + recall + F1_EPSILON)).alias("f1"),
        (-F.col("threshold")).alias("lowest_first"),
        F.col("threshold").alias("argmax"),
        F.coalesce("next_threshold", "threshold").alias("suggested"),
        (F.col("tp") + F.zeroifnull("next_pos")).alias("tp"),
        (F.col("fp") + F.zeroifnull("next_neg")).alias("fp"),
    )
    summary_df = build_threshold_curve(scored_df).agg(
        F.max(candidate).alias("best"), *ranking_metric_aggs()
    )
    tp = F.zeroifnull("best.tp")
    fp = F.zeroifnull("best.fp")
    return summary_df.select(
        F.col("row_count").alias("valid_rows"),
        F.col("best.f1").alias("best_f1"),
        F.col("best.argmax").alias("argmax_threshold"),
        F.coalesce("best.suggested", F.lit(DEFAULT_THRESHOLD)).alias("threshold"),
        (F.col("row_count") - F.col("churn_rows") - fp).alias("tn"),
        fp.alias("fp"),
        (F.col("churn_rows") - tp).alias("fn"),
        tp.alias("tp"),
        "roc_auc",
        "average_precision",
    )


def find_best_f1_threshold(scored_df: DataFrame) -> DataFrame:
    """Return the best F1 and the threshold columns from :func:`build_evaluation_report`."""
    return build_evaluation_report(scored_df).select(
        "best_f1", "argmax_threshold", "threshold"
    )


def compute_monitoring_metrics(
    scored_df: DataFrame, by: Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute actual and predicted churn rates, ROC-AUC and average precision per group."""
    flagged = F.when(F.col("threshold") >= threshold, F.col("pos") + F.col("neg"))
    return (
        build_threshold_curve(scored_df, by)
        .groupBy(*by)
        .agg(*ranking_metric_aggs(), sum_or_zero(flagged).alias("flagged_rows"))
        .select(
            *by,
            "row_count",
            F.try_divide("churn_rows", "row_count").alias("churn_rate"),
            F.try_divide("flagged_rows", "row_count").alias("predicted_rate"),
            "roc_auc",
            "average_precision",
        )
    )
