"""Load, report and publish jobs that use catalog tables, so readers do not need storage paths."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.operators import engagement, quality, series, streaks
from ebbtide.operators.labels import DEFAULT_RULE, ChurnRule, add_churn_label
from ebbtide.operators.ordering import sort_report
from ebbtide.operators.parsing import new_run_id, parse_bronze, with_run_id
from ebbtide.operators.predictions import DEFAULT_THRESHOLD, prediction_table
from ebbtide.operators.retention import build_retention_base
from ebbtide.sources.database import Database
from ebbtide.sources.tables import DATE_PARTITION, create_empty_df
from ebbtide.streaming.sinks import await_all_or_stop, running

TABLES = (
    *("bronze", "clean", "quarantine", "quality_report"),
    *("daily", "patched", "features", "retention", "predictions"),
)


def load(
    database: Database, lines_df: DataFrame, rule: ChurnRule = DEFAULT_RULE
) -> None:
    """Incrementally ingest a stream of bronze lines and overwrite the derived tables."""
    run_id = new_run_id()
    partition_cols = [DATE_PARTITION]
    await_all_or_stop(database.append("bronze", lines_df))
    parsed_df = with_run_id(parse_bronze(database.stream("bronze")), run_id)
    with running(database.append("quarantine", quality.quarantine(parsed_df))):
        await_all_or_stop(
            database.append(
                "clean", quality.filter_valid_rows(parsed_df), partition_cols
            )
        )

    clean_df = database.read("clean")
    database.replace(
        "quality_report",
        quality.build_dq_report(clean_df, run_id, f"{database.name}.clean"),
    )
    database.replace("daily", series.aggregate_daily(clean_df), partition_cols)
    database.replace(
        "patched", series.fill_gaps(database.read("daily")).drop("days_absent")
    )
    database.replace("features", add_churn_label(database.read("patched"), rule))
    database.replace("retention", build_retention_base(database.read("features")))
    for table in ("bronze", "quarantine"):
        database.refresh(table)


def publish(
    database: Database,
    scored_df: DataFrame,
    dictionary_df: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
) -> None:
    """Overwrite the predictions table with the scored rows, their domain codes and decisions."""
    database.publish(
        "predictions", prediction_table(scored_df, dictionary_df, threshold)
    )


def report(database: Database, domain: str) -> Database:
    """Build engagement reports from the daily table and write them to database ``<name>_reports``.

    Each report has about one row per calendar day and is written as a single file so that it is
    read back in date order.
    """
    daily_df = database.read("daily")
    daily_reports = {
        "streak_stats": streaks.streak_stats(streaks.add_streak_length(daily_df)),
        "diversity": engagement.diversity(daily_df),
        "domain_trend": series.get_key_trend(daily_df, domain),
    }
    sorted_reports = {
        name: sort_report(df, [DATE_PARTITION]) for name, df in daily_reports.items()
    }
    sorted_reports["engagement"] = sort_report(
        engagement.period_views(daily_df), ["period_start", "grain"]
    )
    name = f"{database.name}_reports"
    location = f"{database.location}/reports"
    reports_db = Database.open(database.spark, name, location)
    for table, df in sorted_reports.items():
        reports_db.replace(table, df.coalesce(1))
    return reports_db


def summarize_tables(database: Database) -> DataFrame:
    """Return the row count, total views, churn row count and date range of each table.

    A metric is null if the table lacks its source column.
    """
    placeholder_df = create_empty_df(
        database.spark, "count_views bigint, churn int, event_date date"
    )
    summary_dfs = (
        database.read(table)
        .unionByName(placeholder_df, allowMissingColumns=True)
        .agg(
            F.lit(table).alias("table_name"),
            F.count("*").alias("row_count"),
            F.sum("count_views").alias("total_views"),
            F.sum("churn").alias("churn_rows"),
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
        )
        for table in TABLES
    )
    return reduce(DataFrame.union, summary_dfs)
