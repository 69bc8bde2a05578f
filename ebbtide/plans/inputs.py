"""Input readers and helpers shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from ebbtide.operators.labels import build_feature_table
from ebbtide.operators.metrics import filter_valid_scores
from ebbtide.operators.parsing import parse_bronze, with_event_date
from ebbtide.operators.quality import filter_valid_rows
from ebbtide.sources.scratch import new_scratch_path
from ebbtide.sources.tables import read_input
from ebbtide.streaming.bronze import to_bronze_rows

EXAMPLE_DOMAIN = "ylthane.m.d"


def resolve_output_root(spark: SparkSession, root: str | None) -> str:
    """Return the output directory: ``root`` if set, otherwise a new scratch path."""
    return root or new_scratch_path(spark, "output")


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the historical daily view counts."""
    return read_input(spark, data_dir, "daily_counts")


def read_labelled_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily counts and label them using the default churn rule."""
    return build_feature_table(daily_counts(spark, data_dir))


def read_parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed lines into typed rows, including invalid ones."""
    return parse_bronze(to_bronze_rows(read_input(spark, data_dir, "landed_lines")))


def read_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed lines and keep only valid rows."""
    return filter_valid_rows(read_parsed_lines(spark, data_dir))


def read_clean_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid hourly rows and add ``event_date``."""
    return with_event_date(
        filter_valid_rows(read_input(spark, data_dir, "hourly_counts"))
    )


def read_valid_scored_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scored days with a risk score in [0, 1]."""
    return filter_valid_scores(read_input(spark, data_dir, "scored_days"))
