"""Queries that evaluate model scores and publish predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.functions.dates import period_start
from ebbtide.operators import binned_metrics, classification, metrics, predictions
from ebbtide.operators.ordering import preview
from ebbtide.plans.inputs import resolve_output_root, read_valid_scored_days
from ebbtide.sources.tables import publish_table, read_input, replace_table


def model_evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ROC-AUC, average precision, the F1-based threshold and its confusion matrix."""
    return metrics.build_evaluation_report(read_valid_scored_days(spark, data_dir))


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC-AUC and average precision in a single pass, with a checked error bound."""
    return binned_metrics.approx_ranking_metrics(
        read_valid_scored_days(spark, data_dir)
    )


def weekly_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute actual and predicted churn rates, ROC-AUC and average precision per week."""
    week_start = period_start("event_date", "week")
    scored_df = read_valid_scored_days(spark, data_dir).withColumn(
        "week_start", week_start
    )
    return metrics.compute_monitoring_metrics(scored_df, by=["week_start"])


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact precision-recall curve."""
    return metrics.pr_curve(read_valid_scored_days(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve, dropping redundant points."""
    return metrics.roc_curve(read_valid_scored_days(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of risk scores with 50 equal-width bins."""
    return binned_metrics.score_histogram(read_valid_scored_days(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean score with the actual churn rate in ten equal-width bins."""
    return binned_metrics.calibration(read_valid_scored_days(spark, data_dir))


def score_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative gains and lift by decile of descending risk score."""
    return metrics.compute_cumulative_gains(read_valid_scored_days(spark, data_dir))


def score_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-scoring rows as a preview of the model output."""
    scored_df = read_valid_scored_days(spark, data_dir).drop("scored_at")
    return preview(scored_df, by=[F.desc("risk_score"), *scored_df.columns])


def confusion_matrix(
    spark: SparkSession, data_dir: str, threshold: float = predictions.DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute the confusion matrix, by default at the threshold used for published predictions."""
    return classification.confusion_matrix(
        read_valid_scored_days(spark, data_dir), threshold
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class and overall precision, recall and F1 at the suggested threshold."""
    return classification.classification_report(read_valid_scored_days(spark, data_dir))


def risk_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-risk domains for each day."""
    registry_df = read_input(spark, data_dir, "domain_registry")
    return predictions.watchlist(read_valid_scored_days(spark, data_dir), registry_df)


def prediction_table_publish(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the raw scores, then overwrite the table, adding domain codes and predicted labels."""
    path = f"{resolve_output_root(spark, root)}/predictions"
    scored_df = read_input(spark, data_dir, "scored_days")
    replace_table(scored_df, path)
    registry_df = read_input(spark, data_dir, "domain_registry")
    return publish_table(
        predictions.prediction_table(scored_df.drop("scored_at"), registry_df), path
    )
