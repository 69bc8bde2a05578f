"""Churn label queries: churn rates, timing and sensitivity to the labelling rule."""

from pyspark.sql import DataFrame, SparkSession

from ebbtide.operators import labels, retention
from ebbtide.operators.labels import NEXT_MONTH_RULE
from ebbtide.operators.leakage import build_leakage_report
from ebbtide.operators.series import (
    VIEWS_SERIES,
    find_consecutive_runs,
    fill_gaps,
    fill_to_end,
)
from ebbtide.plans.inputs import read_clean_hourly, daily_counts, read_labelled_days


def churn_rate_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate per day, week, month and weekday."""
    return retention.churn_rate(read_labelled_days(spark, data_dir))


def churn_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the domains retained at each stage of their first 90 days."""
    return retention.churn_funnel(read_labelled_days(spark, data_dir))


def survival_curve(
    spark: SparkSession, data_dir: str, count_vanished: bool = False
) -> DataFrame:
    """Estimate the share of domains that have not churned yet, for each day since joining."""
    fill_fn = fill_to_end if count_vanished else fill_gaps
    return retention.compute_survival_curve(
        labels.add_churn_label(fill_fn(daily_counts(spark, data_dir)))
    )


def churn_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive churn days into episodes, since one drop in views flags up to seven days."""
    labelled = read_labelled_days(spark, data_dir)
    return find_consecutive_runs(labelled.filter(labelled.churn == 1))


def cohort_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the domain retention rate by cohort week and age, for a heatmap."""
    return retention.cohort_matrix(
        retention.build_retention_base(read_labelled_days(spark, data_dir))
    )


def churn_labels_next_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label churn over complete 30-day horizons, treating domains that stop appearing as churned."""
    filled_df = fill_to_end(daily_counts(spark, data_dir))
    return labels.add_churn_label(filled_df, NEXT_MONTH_RULE, full_horizon=True).select(
        *VIEWS_SERIES.columns,
        NEXT_MONTH_RULE.baseline_column,
        labels.FUTURE_MIN,
        "threshold",
        "churn"
    )


def churn_rule_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the churn rate varies with the horizon and the threshold factor."""
    return labels.compute_rule_sensitivity(fill_gaps(daily_counts(spark, data_dir)))


def label_changes_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the labels added or flipped by merging the hourly rows into the daily history."""
    return labels.find_label_changes(
        daily_counts(spark, data_dir), read_clean_hourly(spark, data_dir)
    )


def feature_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for target leakage by measuring how well each feature predicts churn on its own."""
    return build_leakage_report(read_labelled_days(spark, data_dir))
