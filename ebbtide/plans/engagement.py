"""Exploratory engagement queries: totals, streaks, diversity, gaps and spikes."""

from pyspark.sql import DataFrame, SparkSession

from ebbtide.jobs.exploration import explore
from ebbtide.operators import anomalies, engagement, mitigation, series, streaks
from ebbtide.operators.ordering import sort_report
from ebbtide.plans.inputs import (
    EXAMPLE_DOMAIN,
    read_clean_hourly,
    daily_counts,
    resolve_output_root,
)
from ebbtide.sources.scratch import stored
from ebbtide.sources.tables import materialize


def exploration_run(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run the full exploratory analysis, write its tables and return the daily overview."""
    return explore(daily_counts(spark, data_dir), resolve_output_root(spark, root))


def engagement_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum views per day, week and month, ordered by grain and date."""
    totals = engagement.period_views(daily_counts(spark, data_dir))
    return sort_report(totals, ["grain", "period_start"])


def active_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct domains with views per day, week and month from the hourly data."""
    return engagement.count_active_keys(read_clean_hourly(spark, data_dir))


def approx_rolling_active_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active domain counts over rolling 1-, 7- and 30-day windows."""
    return engagement.estimate_rolling_active_keys(daily_counts(spark, data_dir))


def weekly_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each week's new, retained, returned and lapsed domains."""
    return engagement.compute_growth_accounting(daily_counts(spark, data_dir))


def domain_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the daily concentration of views across domains, ordered by date."""
    return sort_report(
        engagement.diversity(daily_counts(spark, data_dir)), ["event_date"]
    )


def daily_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each domain's share of total daily views."""
    return engagement.daily_share(daily_counts(spark, data_dir))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average views per domain-day for each weekday."""
    return engagement.weekday_profile(daily_counts(spark, data_dir))


def streak_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the activity flag, streak group and streak length for each domain and date."""
    return streaks.add_streak_length(daily_counts(spark, data_dir))


def calendar_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the consecutive active days ending on each date in a domain's date range."""
    return streaks.add_streak_length(daily_counts(spark, data_dir), consecutive=True)


def streak_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mean and median streak length, ordered by date."""
    return sort_report(
        streaks.streak_stats(streak_lengths(spark, data_dir)), ["event_date"]
    )


def activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each domain's runs of consecutive active days."""
    return streaks.sessionize(daily_counts(spark, data_dir))


def data_quirk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report zero-view days, missing dates, spikes and weekday seasonality in the daily totals."""
    return anomalies.build_anomaly_report(
        stored(engagement.daily_views(daily_counts(spark, data_dir)))
    )


def daily_quirk_mitigation(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write daily views with outages imputed, spikes capped and weekly seasonality removed."""
    adjusted = mitigation.mitigate_quirks(daily_counts(spark, data_dir))
    return materialize(adjusted, f"{resolve_output_root(spark, root)}/daily_adjusted")


def domain_spike_peeling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each domain's spike days by sigma clipping, including those masked by larger spikes."""
    return anomalies.find_spikes_by_sigma_clipping(daily_counts(spark, data_dir))


def domain_trend(
    spark: SparkSession, data_dir: str, domain: str = EXAMPLE_DOMAIN
) -> DataFrame:
    """Return the daily views for a single domain, ordered by date."""
    return series.get_key_trend(daily_counts(spark, data_dir), domain)


def domain_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each domain's date range and the number of observed and missing days within it."""
    return series.compute_key_spans(daily_counts(spark, data_dir))


def find_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every gap in each domain's daily history."""
    return series.find_gaps(daily_counts(spark, data_dir))


def missing_dates_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the missing dates in each domain's history."""
    return series.summarize_missing_dates(daily_counts(spark, data_dir))
