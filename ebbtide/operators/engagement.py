"""Engagement metrics: views, active keys and diversity over time."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.columns import explode_rows
from ebbtide.functions.dates import (
    DAYS_PER_WEEK,
    GRAINS,
    explode_date_range,
    explode_periods,
    period_start,
)
from ebbtide.operators.ordering import sort_report
from ebbtide.operators.series import VIEWS_SERIES, SeriesColumns, last_date
from ebbtide.sources.scratch import stored

TRAILING_WINDOWS = {"dau": 1, "wau": 7, "mau": 30}
# 2**14 registers give a standard error of 0.8% and take 8 KB per day.
SKETCH_BITS = 14


def daily_views(daily_df: DataFrame, series: SeriesColumns = VIEWS_SERIES) -> DataFrame:
    """Sum views per date in the input as ``dau_views``. This counts views, not distinct keys."""
    return daily_df.groupBy(series.date).agg(F.sum(series.value).alias("dau_views"))


def weekly_views(
    daily_df: DataFrame, series: SeriesColumns = VIEWS_SERIES
) -> DataFrame:
    """Sum views per ``week`` (starting Monday) as ``wau_views``. Partial weeks are not scaled."""
    week = period_start(series.date, "week").alias("week")
    return daily_df.groupBy(week).agg(F.sum(series.value).alias("wau_views"))


def monthly_views(
    daily_df: DataFrame, series: SeriesColumns = VIEWS_SERIES
) -> DataFrame:
    """Sum views per calendar ``month`` as ``mau_views``. Partial months are not scaled."""
    month = period_start(series.date, "month").alias("month")
    return daily_df.groupBy(month).agg(F.sum(series.value).alias("mau_views"))


def period_views(
    daily_df: DataFrame,
    grains: Sequence[str] = GRAINS,
    series: SeriesColumns = VIEWS_SERIES,
) -> DataFrame:
    """Sum ``views`` per ``grain`` and ``period_start`` in a single scan."""
    return (
        daily_views(daily_df, series)
        .select(explode_periods(series.date, grains), "dau_views")
        .groupBy("grain", "period_start")
        .agg(F.sum("dau_views").alias("views"))
    )


def daily_kpis(daily_df: DataFrame, series: SeriesColumns = VIEWS_SERIES) -> DataFrame:
    """Compute ``dau_views``, ``active_domains``, ``hhi`` and ``diversity`` per day.

    The Herfindahl index ``hhi`` is the sum of the keys' squared shares. It is computed as the sum
    of squares divided by the squared sum to avoid a join, and is null when the daily total is 0.
    """
    views = F.col(series.value).cast("double")
    total = F.sum(series.value).cast("double")
    return (
        daily_df.groupBy(series.date)
        .agg(
            F.sum(series.value).alias("dau_views"),
            F.count_if(views > 0).alias("active_domains"),
            F.try_divide(F.sum(views * views), total * total).alias("hhi"),
        )
        .withColumn("diversity", 1 - F.col("hhi"))
    )


def diversity(daily_df: DataFrame, series: SeriesColumns = VIEWS_SERIES) -> DataFrame:
    """Return the daily view concentration (``hhi``) and its complement (``diversity``)."""
    return daily_kpis(daily_df, series).select(series.date, "hhi", "diversity")


def daily_share(daily_df: DataFrame, series: SeriesColumns = VIEWS_SERIES) -> DataFrame:
    """Add the daily ``total_views`` and each row's share ``p_d`` (null if the total is 0)."""
    totals_df = daily_views(daily_df, series).withColumnRenamed(
        "dau_views", "total_views"
    )
    # Safe to broadcast: 12 bytes per day for any key count (4 KB a year, 44 MB for years 1-9999).
    return daily_df.join(F.broadcast(totals_df), series.date, "left").select(
        *daily_df.columns,
        "total_views",
        F.try_divide(series.value, "total_views").alias("p_d"),
    )


def weekday_profile(
    daily_df: DataFrame, series: SeriesColumns = VIEWS_SERIES
) -> DataFrame:
    """Compute mean daily views per key for each weekday, from Monday (0) to Sunday."""
    totals_df = daily_df.groupBy(series.date).agg(
        F.sum(series.value).alias("_views"), F.count(series.value).alias("_rows")
    )
    profile_df = totals_df.groupBy(
        F.weekday(series.date).alias("weekday"),
        F.date_format(series.date, "EEEE").alias("weekday_name"),
    ).agg(F.try_divide(F.sum("_views"), F.sum("_rows")).alias("avg_views"))
    return sort_report(profile_df, ["weekday"])


def count_active_keys(
    df: DataFrame, grains: Sequence[str] = GRAINS, series: SeriesColumns = VIEWS_SERIES
) -> DataFrame:
    """Return the exact count of distinct keys with views (``domains``) per period in the input.

    ``df`` may contain multiple rows per key and day.
    """
    is_active = F.bool_or("_is_active").alias("_is_active")
    return (
        df.withColumn("_is_active", F.col(series.value) > 0)
        .groupBy(series.identity)
        .agg(is_active)
        .select(*series.keys, explode_periods(series.date, grains), "_is_active")
        .groupBy(*series.keys, "grain", "period_start")
        .agg(is_active)
        .groupBy("grain", "period_start")
        .agg(F.count_if("_is_active").alias("domains"))
    )


def estimate_rolling_active_keys(
    daily_df: DataFrame,
    windows: Mapping[str, int] = TRAILING_WINDOWS,
    series: SeriesColumns = VIEWS_SERIES,
) -> DataFrame:
    """Estimate distinct active keys over trailing windows for each day in the input's date range.

    The input is aggregated to one HyperLogLog sketch per day, so keys are never shuffled.
    """
    active_key_hash = F.when(F.col(series.value) > 0, F.xxhash64(*series.keys))
    sketches_df = stored(
        daily_df.groupBy(series.date).agg(
            F.hll_sketch_agg(active_key_hash, SKETCH_BITS).alias("_sketch")
        )
    )
    calendar_df = sketches_df.select(
        explode_date_range(F.min(series.date), F.max(series.date)).alias(series.date)
    )
    day_offsets = F.sequence(F.lit(0), F.lit(max(windows.values()) - 1))
    exploded_df = (
        sketches_df.withColumn("_age", F.explode(day_offsets))
        .withColumn(series.date, F.date_add(series.date, "_age"))
        .filter(F.col(series.date) <= last_date(sketches_df, series))
    )

    def estimate_distinct(days: int) -> Column:
        sketch_in_window = F.when(F.col("_age") < days, F.col("_sketch"))
        return F.hll_sketch_estimate(
            F.hll_union_agg(sketch_in_window, allowDifferentLgConfigK=True)
        )

    return (
        exploded_df.unionByName(calendar_df, allowMissingColumns=True)
        .groupBy(series.date)
        .agg(*(estimate_distinct(days).alias(name) for name, days in windows.items()))
    )


def compute_growth_accounting(
    daily_df: DataFrame, series: SeriesColumns = VIEWS_SERIES
) -> DataFrame:
    """Break down the week-over-week change in active keys.

    An active key is ``new``, ``retained`` from the previous week, or ``returned`` after inactivity.
    A key is ``lapsed`` if it was active in the previous week but not the current one. Weeks with
    no keys in any of these categories are omitted.
    """
    week = period_start(series.date, "week")
    active_df = daily_df.filter(F.col(series.value) > 0).select(
        week.alias("week"),
        F.datediff(week, F.lag(week).over(series.timeline)).alias("since"),
        F.datediff(F.lead(week).over(series.timeline), week).alias("until"),
    )
    days_since_prev = F.col("since")
    days_until_next = F.col("until")
    active_status = (
        F.when(days_since_prev.isNull(), "new")
        .when(days_since_prev == DAYS_PER_WEEK, "retained")
        .when(days_since_prev > DAYS_PER_WEEK, "returned")
    )
    lapsed_status = F.when(
        days_until_next.isNull() | (days_until_next > DAYS_PER_WEEK), "lapsed"
    )
    transitions = [
        {"week_start": F.col("week"), "move": active_status},
        {"week_start": F.date_add("week", DAYS_PER_WEEK), "move": lapsed_status},
    ]
    statuses = ("new", "retained", "returned", "lapsed")
    status_col = F.col("move")
    return (
        active_df.select(explode_rows(transitions))
        .filter(
            status_col.isNotNull()
            & (F.col("week_start") <= last_date(daily_df, series))
        )
        .groupBy("week_start")
        .agg(
            *(
                F.count_if(status_col == status).alias(f"{status}_domains")
                for status in statuses
            )
        )
    )
