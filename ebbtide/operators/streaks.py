"""Activity streaks, a proxy for session length in logs without session data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.operators.series import (
    VIEWS_SERIES,
    SeriesColumns,
    find_consecutive_runs,
    fill_gaps,
)


def add_streak_groups(
    daily: DataFrame, series: SeriesColumns = VIEWS_SERIES
) -> DataFrame:
    """Add ``is_active`` (1 if views > 0) and ``streak_group``, the key's running inactive row count."""
    is_active = (F.col(series.value) > 0).cast("int")
    return daily.withColumns(
        {
            "is_active": is_active,
            "streak_group": F.sum(1 - is_active).over(series.to_date),
        }
    )


def add_streak_length(
    daily: DataFrame, consecutive: bool = False, series: SeriesColumns = VIEWS_SERIES
) -> DataFrame:
    """Add the :func:`add_streak_groups` columns and ``streak_len``, which is 0 on inactive rows.

    By default, a streak counts rows, including the inactive row that starts its group, and missing
    dates are ignored. With ``consecutive``, it counts only active calendar days, and missing dates
    are filled in as inactive.
    """
    if consecutive:
        daily = fill_gaps(daily, series=series).select(series.columns)
    row_num = F.col("_position")
    is_active = F.col("is_active") == 1
    last_inactive_row = F.max(F.when(~is_active, row_num)).over(series.to_date)
    streak_offset = F.coalesce(
        last_inactive_row if consecutive else last_inactive_row - 1, F.lit(0)
    )
    return (
        add_streak_groups(daily, series)
        .withColumn("_position", F.row_number().over(series.timeline))
        .withColumn(
            "streak_len", F.when(is_active, row_num - streak_offset).otherwise(0)
        )
        .drop("_position")
    )


def streak_stats(streaks: DataFrame, series: SeriesColumns = VIEWS_SERIES) -> DataFrame:
    """Compute the mean and lower median streak length per date, including zeros.

    The number of distinct streak lengths per date is bounded by the date range, so the exact median
    is computed from a small histogram.
    """
    histogram = streaks.groupBy(series.date, "streak_len").agg(
        F.count("*").alias("_keys")
    )
    date_window = Window.partitionBy(series.date)
    reaches_median = 2 * F.sum("_keys").over(
        date_window.orderBy("streak_len")
    ) >= F.sum("_keys").over(date_window)
    streak_len = F.col("streak_len")
    return (
        histogram.withColumn("_reaches_middle", reaches_median)
        .groupBy(series.date)
        .agg(
            (F.sum(streak_len * F.col("_keys")) / F.sum("_keys")).alias("avg_streak"),
            F.min(F.when(F.col("_reaches_middle"), streak_len)).alias("median_streak"),
        )
    )


def sessionize(daily: DataFrame, series: SeriesColumns = VIEWS_SERIES) -> DataFrame:
    """Return one row per session, defined as a key's run of consecutive days with views."""
    return find_consecutive_runs(daily.filter(F.col(series.value) > 0), series)
