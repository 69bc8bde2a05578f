"""Correct a daily series for the outages, spikes and seasonality detected by ``anomalies``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.functions.sigma import DEFAULT_SIGMAS, with_sigma_bound
from ebbtide.operators.engagement import daily_views
from ebbtide.operators.series import VIEWS_SERIES, SeriesColumns, fill_gaps
from ebbtide.operators.spreading import spread
from ebbtide.sources.scratch import broadcast_if_small


def mitigate_quirks(
    daily_df: DataFrame,
    sigmas: float = DEFAULT_SIGMAS,
    series: SeriesColumns = VIEWS_SERIES,
) -> DataFrame:
    """Return the gap-filled series with ``repaired_views`` and ``adjusted_views``.

    An outage is a date on which no key has any views. ``repaired_views`` caps non-outage days at
    the key's spike cutoff and imputes outages with the key's mean for that weekday.
    ``adjusted_views`` divides the result by ``weekday_factor``, the ratio of that weekday mean to
    the key's overall mean. Empty means and division by zero yield null. All windows reuse the
    gap-filling shuffle.
    """
    key_window = Window.partitionBy(*series.keys)
    weekday_window = Window.partitionBy(*series.keys, F.weekday(series.date))
    dense_df = (
        fill_gaps(spread(daily_df, series.keys), series=series)
        .join(broadcast_if_small(daily_views(daily_df, series)), series.date, "left")
        .withColumn("is_outage", F.zeroifnull("dau_views") == 0)
    )
    valid_views = F.when(~F.col("is_outage"), F.col(series.value))
    mean_cols = {
        "_weekday_mean": F.avg("_capped").over(weekday_window),
        "_mean": F.avg("_capped").over(key_window),
    }
    repaired_views = F.coalesce("_capped", "_weekday_mean")
    weekday_factor = F.try_divide("_weekday_mean", "_mean")
    return (
        with_sigma_bound(dense_df, "_bound", valid_views, key_window, sigmas)
        .withColumn(
            "is_spike", F.coalesce(valid_views > F.col("_bound.limit"), F.lit(False))
        )
        .withColumn(
            "_capped",
            F.when(F.col("is_spike"), F.col("_bound.cutoff")).otherwise(valid_views),
        )
        .withColumns(mean_cols)
        .select(
            *(*series.columns, "is_outage", "is_spike"),
            repaired_views.alias("repaired_views"),
            weekday_factor.alias("weekday_factor"),
            F.try_divide(repaired_views, weekday_factor).alias("adjusted_views"),
        )
    )
