"""Data quality and file delivery queries over the raw data."""

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.operators import anomalies, deliveries, quality
from ebbtide.plans.inputs import (
    read_clean_hourly,
    read_clean_lines,
    resolve_output_root,
)
from ebbtide.sources.tables import materialize, read_input

NATURAL_KEYS = {
    "daily_counts": ("domain_code", "event_date"),
    "hourly_counts": ("domain_code", "event_timestamp"),
    "scored_days": ("domain_id", "event_date"),
}


def parse_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each landed line and return the route a load would assign, without writing output."""
    return quality.route_lines(read_input(spark, data_dir, "landed_lines")).select(
        "value", "source_path", "domain_code", "count_views", "event_timestamp", "route"
    )


def route_parsed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each hourly row as clean, quarantined or neither, with its data quality reason."""
    return quality.route_rows(read_input(spark, data_dir, "hourly_counts")).select(
        "domain_code",
        "count_views",
        "file_path",
        "event_timestamp",
        "route",
        "dq_reason",
    )


def expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hourly rows that pass and fail each quality rule, before any filtering."""
    return quality.compute_expectation_metrics(
        read_input(spark, data_dir, "hourly_counts")
    )


def key_uniqueness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each table's row count with its number of distinct natural keys."""
    checks = (
        quality.key_uniqueness(read_input(spark, data_dir, table_name), keys).select(
            F.lit(table_name).alias("table_name"), "*"
        )
        for table_name, keys in NATURAL_KEYS.items()
    )
    return reduce(DataFrame.union, checks)


def strict_quarantine(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine all rejected lines with their raw text, even those the standard load drops."""
    rejected_df = quality.get_rejected_lines(
        read_input(spark, data_dir, "landed_lines")
    )
    return materialize(
        rejected_df, f"{resolve_output_root(spark, root)}/strict_quarantine"
    )


def file_route_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each file's line count by route: dropped, quarantined, lost or loaded."""
    return quality.audit_files(read_input(spark, data_dir, "landed_lines"))


def run_quality_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid row ratio and cumulative valid row count for each load run."""
    return quality.build_run_history(read_input(spark, data_dir, "hourly_counts"))


def late_records(
    spark: SparkSession,
    data_dir: str,
    max_delay: dt.timedelta = deliveries.DEFAULT_MAX_DELAY,
) -> DataFrame:
    """Return the valid rows ingested more than ``max_delay`` after their event time."""
    return deliveries.find_late_records(
        read_clean_hourly(spark, data_dir), max_delay
    ).select(
        "domain_code",
        "count_views",
        "file_path",
        "event_timestamp",
        "ingested_at",
        "delay_seconds",
    )


def ingest_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily ingestion delay quantiles to help choose a late-data threshold."""
    return deliveries.delay_quantiles(read_clean_hourly(spark, data_dir))


def missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates whose totals are incomplete because of missing hours."""
    return deliveries.find_missing_hours(read_input(spark, data_dir, "hourly_counts"))


def hourly_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the valid rows more than three standard deviations above their domain's mean."""
    return anomalies.find_outliers(read_clean_hourly(spark, data_dir)).select(
        "domain_code", "event_timestamp", "file_path", "count_views", "cutoff"
    )


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files that were redelivered under another path and would be double-counted."""
    return deliveries.find_duplicate_files(read_input(spark, data_dir, "landed_lines"))


def daily_rollup_without_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum daily views after deduplicating redelivered files, and report the excluded views."""
    duplicate_files_df = redelivered_files(spark, data_dir)
    return deliveries.rollup_without_duplicates(
        read_clean_lines(spark, data_dir), duplicate_files_df
    )
