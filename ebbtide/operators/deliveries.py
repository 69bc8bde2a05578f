"""Data quality checks for late, duplicate and missing file deliveries."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.columns import sum_or_zero
from ebbtide.functions.dates import (
    HOURS_PER_DAY,
    micros_between,
    seconds_between,
    utc_date,
    utc_hour,
)
from ebbtide.operators.parsing import extract_path_timestamp
from ebbtide.operators.series import VIEWS_SERIES
from ebbtide.sources.scratch import broadcast_if_small, stored

DEFAULT_MAX_DELAY = dt.timedelta(hours=24)
# The rank error of an approximate quantile over n rows is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
_FINGERPRINT_COLUMNS = ["stamp", "line_count", "digest_1", "digest_2"]


def is_late(max_delay: dt.timedelta = DEFAULT_MAX_DELAY) -> Column:
    """Return whether a row was ingested strictly more than ``max_delay`` after its event time."""
    max_delay_micros = max_delay // dt.timedelta(microseconds=1)
    return micros_between("event_timestamp", "ingested_at") > max_delay_micros


def _delay_seconds() -> Column:
    return seconds_between("event_timestamp", "ingested_at")


def find_late_records(
    clean_df: DataFrame, max_delay: dt.timedelta = DEFAULT_MAX_DELAY
) -> DataFrame:
    """Return late-arriving records with their ``delay_seconds``."""
    return clean_df.filter(is_late(max_delay)).withColumn(
        "delay_seconds", _delay_seconds()
    )


def delay_quantiles(
    clean_df: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles and the exact max of the delay in seconds per event date."""
    delay = _delay_seconds()
    fractions = [percentile / 100 for percentile in percentiles]
    stats_df = clean_df.groupBy("event_date").agg(
        F.count("*").alias("row_count"),
        F.percentile_approx(delay, fractions, QUANTILE_ACCURACY).alias("quantiles"),
        F.max(delay).alias("max_delay"),
    )
    quantiles = (
        F.get("quantiles", i).alias(f"p{p}_delay") for i, p in enumerate(percentiles)
    )
    return stats_df.select("event_date", "row_count", *quantiles, "max_delay")


def find_missing_hours(df: DataFrame) -> DataFrame:
    """Return the UTC dates with partial hourly coverage, along with their missing hours."""
    hour_bit = F.call_function("shiftleft", F.lit(1), utc_hour("event_timestamp"))
    all_hours = F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1))
    return (
        df.filter(F.col("event_timestamp").isNotNull())
        .groupBy(utc_date("event_timestamp").alias("event_date"))
        .agg(F.bit_or(hour_bit).alias("seen"))
        .select(
            "event_date",
            F.bit_count("seen").alias("hours_present"),
            F.filter(all_hours, lambda hour: F.bit_get("seen", hour) == 0).alias(
                "absent_hours"
            ),
        )
        .filter(F.col("hours_present") < HOURS_PER_DAY)
    )


def compute_file_fingerprints(lines_df: DataFrame) -> DataFrame:
    """Return one row per file with its arrival time and content fingerprint.

    The fingerprint consists of the path timestamp, the line count and the exact sums of two 64-bit
    hashes of each line. The sums are order-independent but sensitive to duplicate lines. Each task
    partially aggregates its own file split, so neither lines nor whole files are shuffled.
    """

    def digest_agg(seed: int) -> Column:
        line_hash = F.xxhash64(F.lit(seed), "value")
        return F.sum(line_hash.cast("decimal(38,0)")).alias(f"digest_{seed}")

    files_df = lines_df.groupBy("source_path").agg(
        F.min("landed_at").alias("arrived_at"),
        F.count("*").alias("line_count"),
        digest_agg(1),
        digest_agg(2),
    )
    return files_df.withColumn("stamp", extract_path_timestamp())


def find_duplicate_files(lines_df: DataFrame) -> DataFrame:
    """Return the files that duplicate another file's path timestamp and lines.

    ``original_path`` identifies the copy that arrived first, with ties broken by the lowest path.
    """
    files_df = stored(compute_file_fingerprints(lines_df)).filter(F.col("stamp") != "")
    originals_df = (
        files_df.groupBy(_FINGERPRINT_COLUMNS)
        .agg(
            F.min(F.struct("arrived_at", "source_path")).source_path.alias(
                "original_path"
            ),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
    )
    return (
        files_df.join(broadcast_if_small(originals_df), _FINGERPRINT_COLUMNS)
        .filter(F.col("source_path") != F.col("original_path"))
        .select("source_path", "original_path", "line_count")
    )


def rollup_without_duplicates(
    clean_df: DataFrame, duplicates_df: DataFrame
) -> DataFrame:
    """Aggregate daily views, excluding the files in ``duplicates_df``.

    The excluded views are reported as ``duplicate_views``.
    """
    flags_df = duplicates_df.select(
        F.col("source_path").alias("file_path"), F.lit(True).alias("is_copy")
    )
    views = F.col(VIEWS_SERIES.value)
    is_duplicate = F.col("is_copy")
    return (
        clean_df.join(broadcast_if_small(flags_df), "file_path", "left")
        .groupBy(VIEWS_SERIES.identity)
        .agg(
            sum_or_zero(F.when(is_duplicate.isNull(), views)).alias(VIEWS_SERIES.value),
            sum_or_zero(F.when(is_duplicate, views)).alias("duplicate_views"),
        )
    )
