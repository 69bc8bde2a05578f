"""Queries that load, rebuild or repair tables and return the written results."""

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.functions.columns import sum_or_zero
from ebbtide.jobs import gold, named
from ebbtide.jobs.lakehouse import Lakehouse
from ebbtide.jobs.replay import RoutedTables
from ebbtide.operators.deliveries import is_late
from ebbtide.operators.parsing import new_run_id
from ebbtide.operators.predictions import DEFAULT_THRESHOLD
from ebbtide.operators.series import aggregate_daily, fill_gaps
from ebbtide.plans.inputs import (
    EXAMPLE_DOMAIN,
    read_clean_hourly,
    read_clean_lines,
    daily_counts,
    read_labelled_days,
    resolve_output_root,
)
from ebbtide.sources.database import Database
from ebbtide.sources.tables import read_input, stream_input
from ebbtide.streaming.bronze import to_bronze_rows
from ebbtide.streaming.daily_table import DailyBatch


def _lakehouse(spark: SparkSession, root: str | None) -> Lakehouse:
    return Lakehouse(spark, resolve_output_root(spark, root))


def _bronze_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_bronze_rows(stream_input(spark, data_dir, "landed_lines"))


def silver_clean_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream valid landed lines into the clean table; reuse ``root`` to resume the load."""
    silver = _lakehouse(spark, root).silver
    silver.load_clean(_bronze_stream(spark, data_dir), new_run_id())
    return silver.clean().drop("run_id")


def silver_quarantine_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream lines that fail a quality rule into quarantine; reuse ``root`` to resume the load."""
    silver = _lakehouse(spark, root).silver
    silver.load_quarantine(_bronze_stream(spark, data_dir), new_run_id())
    return silver.quarantine().drop("run_id")


def silver_quality_report(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Incrementally load the clean table and overwrite the quality report with its row count."""
    silver = _lakehouse(spark, root).silver
    run_id = new_run_id()
    silver.load_clean(_bronze_stream(spark, data_dir), run_id)
    return silver.write_report(run_id)


def full_refresh_rebuild(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the silver tables, run a full refresh, and report totals and stale rows per table."""
    lakehouse = _lakehouse(spark, root)
    bronze_df = _bronze_stream(spark, data_dir)
    first_run_id = new_run_id()
    lakehouse.silver.load(bronze_df, first_run_id)
    lakehouse.full_refresh(bronze_df)

    def summarize(table_name: str, df: DataFrame) -> DataFrame:
        return df.agg(
            F.lit(table_name).alias("table_name"),
            F.count("*").alias("row_count"),
            sum_or_zero("count_views").alias("total_views"),
            F.count_if(F.col("run_id") == first_run_id).alias("stale_rows"),
        )

    silver = lakehouse.silver
    return summarize("clean", silver.clean()).union(
        summarize("quarantine", silver.quarantine())
    )


def gold_daily_rollup(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Aggregate the clean lines by domain and day and overwrite the daily table."""
    daily_table = _lakehouse(spark, root).daily
    daily_table.replace(aggregate_daily(read_clean_lines(spark, data_dir)))
    return daily_table.read()


def gold_daily_patched(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Overwrite the gap-filled daily table, where missing days are flagged and have 0 views."""
    filled_df = gold.write_gap_filled(
        daily_counts(spark, data_dir), _lakehouse(spark, root).gold_root
    )
    return filled_df.drop("days_absent")


def gold_churn_features(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Overwrite the feature table, labelling days before a domain's traffic drops 70% as churn."""
    filled_df = fill_gaps(daily_counts(spark, data_dir))
    return gold.write_features(filled_df, _lakehouse(spark, root).gold_root)


def gold_churn_retention(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Overwrite the retention table with each labelled day and its domain's join date."""
    return gold.write_retention(
        read_labelled_days(spark, data_dir), _lakehouse(spark, root).gold_root
    )


def daily_merge_late_rows(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the daily counts, then merge in the valid hourly rows by event date."""
    daily_table = _lakehouse(spark, root).daily
    daily_table.replace(daily_counts(spark, data_dir))
    daily_table.merge(
        DailyBatch.of(read_clean_hourly(spark, data_dir)), batch_id="hourly_counts"
    )
    return daily_table.read()


def date_range_backfill(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    first: dt.date = dt.date(2025, 1, 20),
    last: dt.date = dt.date(2025, 2, 2),
) -> DataFrame:
    """Build the daily table from on-time rows, then backfill a date range to include late rows."""
    daily_table = _lakehouse(spark, root).daily
    clean_df = read_clean_hourly(spark, data_dir)
    daily_table.replace(aggregate_daily(clean_df.filter(~is_late())))
    daily_table.backfill(clean_df, first, last)
    return daily_table.read()


def quarantine_replay(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Replay quarantined rows fixable by normalizing the domain code, and update daily totals."""
    routed_tables = RoutedTables(spark, resolve_output_root(spark, root))
    routed_tables.load(read_input(spark, data_dir, "hourly_counts"))
    routed_tables.replay()
    return routed_tables.recovery_report()


def named_tables_run(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    database: str | None = None,
    domain: str = EXAMPLE_DOMAIN,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Load and publish the database tables twice, run the report, and summarize each table."""
    location = root if database else resolve_output_root(spark, root)
    db = Database.open(spark, database or f"ebbtide_{uuid.uuid4().hex}", location)
    scored_df = read_input(spark, data_dir, "scored_days")
    registry_df = read_input(spark, data_dir, "domain_registry")
    if not db.has("predictions"):
        db.publish("predictions", scored_df)
    for _ in range(2):
        named.load(db, _bronze_stream(spark, data_dir))
        named.publish(db, scored_df.drop("scored_at"), registry_df, threshold)
    named.report(db, domain)
    return named.summarize_tables(db)
