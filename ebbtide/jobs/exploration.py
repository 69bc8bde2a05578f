"""Exploratory analysis of the daily table, with one output table per analysis."""

import logging

from pyspark.sql import DataFrame

from ebbtide.functions.dates import period_start
from ebbtide.operators import anomalies, engagement, streaks
from ebbtide.operators.series import summarize_missing_dates
from ebbtide.sources.tables import materialize, materialize_all

log = logging.getLogger(__name__)

OVERVIEW_COLUMNS = (
    "event_date",
    "dau_views",
    "wau_views",
    "mau_views",
    "diversity",
    "is_spike",
    "avg_streak",
)


def explore(daily: DataFrame, root: str) -> DataFrame:
    """Overwrite all exploration tables under ``root`` and return the daily overview."""
    log.info("the daily table has %d rows", daily.count())
    base_tables = materialize_all(
        root,
        daily_views_and_diversity=engagement.daily_kpis(daily),
        streak_stats=streaks.streak_stats(streaks.add_streak_length(daily)),
        weekday_profile=engagement.weekday_profile(daily),
        missing_dates=summarize_missing_dates(daily),
    )
    daily_totals = base_tables["daily_views_and_diversity"]
    derived_tables = materialize_all(
        root,
        weekly_views=engagement.weekly_views(daily_totals, anomalies.TOTALS_SERIES),
        monthly_views=engagement.monthly_views(daily_totals, anomalies.TOTALS_SERIES),
        quirks=anomalies.build_anomaly_report(daily_totals),
    )
    overview = (
        daily_totals.withColumn("week", period_start("event_date", "week"))
        .withColumn("month", period_start("event_date", "month"))
        .withColumn("is_spike", anomalies.is_spike(daily_totals))
        .join(derived_tables["weekly_views"], "week")
        .join(derived_tables["monthly_views"], "month")
        .join(base_tables["streak_stats"], "event_date")
    )
    return materialize(overview.select(*OVERVIEW_COLUMNS), f"{root}/overview")
