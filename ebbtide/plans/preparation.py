"""Queries that prepare labelled data for model training."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ebbtide.operators import encoding, splits
from ebbtide.operators.features import build_model_input
from ebbtide.operators.labels import get_labelled_keys
from ebbtide.operators.series import VIEWS_SERIES
from ebbtide.plans.inputs import daily_counts, read_labelled_days, resolve_output_root
from ebbtide.sources.scratch import stored
from ebbtide.sources.tables import materialize, read_input


def label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign IDs in sorted order to the distinct values of each hourly string column."""
    return encoding.label_dictionary(read_input(spark, data_dir, "hourly_counts"))


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the string columns of the hourly rows with their dictionary IDs."""
    encoded_df, _ = encoding.encode_labels(read_input(spark, data_dir, "hourly_counts"))
    return encoded_df


def model_input_matrix(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the ten model features for each labelled day and write the domain ID dictionary."""
    domain_ids_df = encoding.domain_dictionary(
        get_labelled_keys(daily_counts(spark, data_dir))
    )
    dictionary_df = materialize(
        domain_ids_df, f"{resolve_output_root(spark, root)}/domain_dictionary"
    )
    return build_model_input(read_labelled_days(spark, data_dir), dictionary_df)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count churn and non-churn days and compute the positive class weight."""
    return splits.class_balance(read_labelled_days(spark, data_dir))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled days to five shuffled folds, stratified by churn label."""
    labelled_df = read_labelled_days(spark, data_dir).select(
        *VIEWS_SERIES.identity, "churn"
    )
    return splits.assign_stratified_folds(stored(labelled_df))


def time_split(
    spark: SparkSession, data_dir: str, cutoff: dt.date | None = None
) -> DataFrame:
    """Split labelled days into train and test at ``cutoff`` (default: last date minus 28 days)."""
    labelled_df = read_labelled_days(spark, data_dir).select(
        *VIEWS_SERIES.identity, "churn"
    )
    return splits.split_by_time(
        labelled_df, cutoff or splits.get_cutoff_date(daily_counts(spark, data_dir))
    )
