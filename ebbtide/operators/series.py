"""Operators for daily time series with one row per key and date.

A key's row count is bounded by the date range, regardless of its traffic. Per-key windows and
arrays are therefore bounded in size, which would not be the case on hourly rows.
"""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ebbtide.functions.dates import explode_date_range


@dataclass(frozen=True)
class SeriesColumns:
    """The column names of a daily time series table."""

    keys: tuple[str, ...] = ("domain_code",)
    date: str = "event_date"
    value: str = "count_views"

    @property
    def identity(self) -> list[str]:
        """The columns that uniquely identify a row."""
        return [*self.keys, self.date]

    @property
    def columns(self) -> list[str]:
        """The key, date and value columns."""
        return [*self.identity, self.value]

    @property
    def timeline(self) -> WindowSpec:
        """A window partitioned by key and ordered by date."""
        return Window.partitionBy(*self.keys).orderBy(self.date)

    @property
    def to_date(self) -> WindowSpec:
        """A cumulative window from each key's first row through the current row."""
        return self.timeline.rowsBetween(Window.unboundedPreceding, Window.currentRow)


VIEWS_SERIES = SeriesColumns()


def aggregate_daily(df: DataFrame, series: SeriesColumns = VIEWS_SERIES) -> DataFrame:
    """Sum the value per key and date. Map-side aggregation prevents skew from hot keys."""
    return df.groupBy(series.identity).agg(F.sum(series.value).alias(series.value))


def last_date(daily: DataFrame, series: SeriesColumns = VIEWS_SERIES) -> Column:
    """Return the table's latest date as a scalar subquery."""
    return daily.agg(F.max(series.date)).scalar()


def get_recent_rows(
    daily: DataFrame, num_rows: int, series: SeriesColumns = VIEWS_SERIES
) -> DataFrame:
    """Return the latest ``num_rows`` rows for each key, including ties on date.

    Spark also applies the rank limit before the shuffle, so older rows are pruned map-side.
    """
    latest_first_window = Window.partitionBy(*series.keys).orderBy(F.desc(series.date))
    ranked = daily.withColumn("_age", F.rank().over(latest_first_window))
    return ranked.filter(F.col("_age") <= num_rows).drop("_age")


def get_latest_rows(
    daily: DataFrame, series: SeriesColumns = VIEWS_SERIES
) -> DataFrame:
    """Return the latest row for each key."""
    is_last = F.lead(series.date).over(series.timeline).isNull()
    return daily.withColumn("_is_last", is_last).filter("_is_last").drop("_is_last")


def get_key_trend(
    daily: DataFrame, *key_values: object, series: SeriesColumns = VIEWS_SERIES
) -> DataFrame:
    """Return the dates and values for a single key, ordered by date."""
    for name, value in zip(series.keys, key_values, strict=True):
        daily = daily.filter(F.col(name) == value)
    # A key has few rows, so sort in one partition to avoid range partitioning's sampling scan.
    return (
        daily.select(series.date, series.value)
        .repartition(1)
        .sortWithinPartitions(series.date)
    )


def compute_key_spans(
    daily: DataFrame, series: SeriesColumns = VIEWS_SERIES
) -> DataFrame:
    """Compute each key's date range and the number of observed and missing days within it."""
    spans = daily.groupBy(*series.keys).agg(
        F.min(series.date).alias("start_date"),
        F.max(series.date).alias("end_date"),
        F.count("*").alias("observed_days"),
    )
    calendar_days = F.datediff("end_date", "start_date") + 1
    return spans.withColumn("missing_days", calendar_days - F.col("observed_days"))


def build_date_spine(
    spans: DataFrame, max_days: int | None = None, series: SeriesColumns = VIEWS_SERIES
) -> DataFrame:
    """Generate one row per key and date from ``start_date`` through ``end_date``.

    A single outlier date can inflate a key's spine. If ``max_days`` is set, the job fails when the
    start and end dates are more than that many days apart.
    """
    span_days = _enforce_max_days(
        F.datediff("end_date", "start_date"), max_days, series
    )
    spine_date = explode_date_range("start_date", F.date_add("start_date", span_days))
    return spans.select(*series.keys, spine_date.alias(series.date))


def _enforce_max_days(
    days: Column, max_days: int | None, series: SeriesColumns
) -> Column:
    if max_days is None:
        return days
    message = F.concat_ws(
        " ", F.lit(f"dates more than {max_days} days apart for"), *series.keys
    )
    return F.when(days > max_days, F.raise_error(message)).otherwise(days)


def find_gaps(daily: DataFrame, series: SeriesColumns = VIEWS_SERIES) -> DataFrame:
    """Return the first row after each gap, with ``prev_date`` and ``gap_days`` (days since then)."""
    prev_date = F.lag(series.date).over(series.timeline)
    return daily.select(
        "*",
        prev_date.alias("prev_date"),
        F.datediff(series.date, prev_date).alias("gap_days"),
    ).filter(F.col("gap_days") > 1)


def fill_gaps(
    daily: DataFrame,
    fill: int = 0,
    through: Column | dt.date | None = None,
    max_days: int | None = None,
    series: SeriesColumns = VIEWS_SERIES,
) -> DataFrame:
    """Fill missing dates and null values in each key's date range with ``fill``.

    ``is_missing`` flags the filled rows, and ``days_absent`` numbers the days of each gap from 1.
    Each row is exploded into itself and the missing dates after it. This needs one shuffle and no
    join, and leaves the output partitioned by key for downstream windows.

    ``through`` extends every range to that date, padding keys that stop appearing in the data.
    If ``max_days`` is set, the job fails when consecutive rows are more than that many days apart.
    """
    date_col = F.col(series.date)
    value_col = F.col(series.value)
    with_next_date = daily.withColumn("_next", F.lead(date_col).over(series.timeline))
    fill_end_date = F.coalesce(F.date_sub("_next", 1), F.lit(through).cast("date"))
    gap_days = _enforce_max_days(
        F.datediff(fill_end_date, date_col) + 1, max_days, series
    )
    offsets = F.sequence(F.lit(0), F.greatest(gap_days - 1, F.lit(0)))
    is_missing = (F.col("days_absent") > 0) | value_col.isNull()
    return with_next_date.withColumn("days_absent", F.explode(offsets)).select(
        *series.keys,
        F.date_add(date_col, "days_absent").alias(series.date),
        F.when(is_missing, fill).otherwise(value_col).alias(series.value),
        is_missing.alias("is_missing"),
        "days_absent",
    )


def fill_to_end(daily: DataFrame, series: SeriesColumns = VIEWS_SERIES) -> DataFrame:
    """Fill gaps through the table's latest date, zero-padding keys that stop appearing."""
    return fill_gaps(daily, through=last_date(daily, series), series=series)


def summarize_missing_dates(
    daily: DataFrame, series: SeriesColumns = VIEWS_SERIES
) -> DataFrame:
    """Return the count and ascending list of missing dates for each key with gaps."""
    missing_dates = F.sequence(F.date_add("prev_date", 1), F.date_sub(series.date, 1))
    return (
        find_gaps(daily, series)
        .groupBy(*series.keys)
        .agg(
            F.sum(F.col("gap_days") - 1).alias("missing_count"),
            F.sort_array(F.flatten(F.collect_list(missing_dates)))
            .cast("array<string>")
            .alias("missing_dates"),
        )
    )


def find_consecutive_runs(
    daily: DataFrame, series: SeriesColumns = VIEWS_SERIES
) -> DataFrame:
    """Group each key's rows into runs of consecutive dates, with the total ``views`` per run."""
    # Gaps and islands: the date minus the row number is constant within a run of consecutive dates.
    island_id = F.unix_date(series.date) - F.row_number().over(series.timeline)
    return (
        daily.withColumn("_run", island_id)
        .groupBy(*series.keys, "_run")
        .agg(
            F.min(series.date).alias("start_date"),
            F.max(series.date).alias("end_date"),
            F.count("*").cast("int").alias("length_days"),
            F.sum(series.value).alias("views"),
        )
        .drop("_run")
    )
