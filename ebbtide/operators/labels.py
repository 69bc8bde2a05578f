"""Churn labelling: flag keys that are about to lose most of their recent traffic.

Window frames are row-based, so the input series must have no gaps (see ``series.fill_gaps``).
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.functions.columns import explode_rows, sum_or_zero
from ebbtide.operators.series import (
    VIEWS_SERIES,
    SeriesColumns,
    aggregate_daily,
    fill_gaps,
    compute_key_spans,
)
from ebbtide.operators.spreading import spread
from ebbtide.sources.scratch import materialize_with_aggregate

FUTURE_MIN = "min_views_future"
FUTURE_PREFIX = "views_plus_"


@dataclass(frozen=True)
class ChurnRule:
    """Churn definition: a day is labelled as churn if views on any of the next ``horizon`` days
    are at most ``factor`` times the mean of the ``baseline_days`` preceding the labelled day.
    """

    baseline_days: int = 3
    horizon: int = 7
    factor: float = 0.3

    def __post_init__(self) -> None:
        if self.baseline_days < 1 or self.horizon < 1:
            raise ValueError("baseline_days and horizon must be at least 1")

    @property
    def baseline_column(self) -> str:
        """The name of the trailing mean column."""
        return f"avg_views_past_{self.baseline_days}d"


DEFAULT_RULE = ChurnRule()
NEXT_MONTH_RULE = ChurnRule(horizon=30)


def looks_ahead(column: str) -> bool:
    """Return whether a feature table column contains view counts from future days."""
    return column == FUTURE_MIN or column.startswith(FUTURE_PREFIX)


def _min_over_horizon(horizon: int, series: SeriesColumns) -> Column:
    return F.min(series.value).over(series.timeline.rowsBetween(1, horizon))


def trailing_mean(
    dense: DataFrame,
    rule: ChurnRule = DEFAULT_RULE,
    series: SeriesColumns = VIEWS_SERIES,
) -> DataFrame:
    """Add the mean of the preceding days and the churn ``threshold`` derived from it.

    Early days use a partial window; both columns are null on a key's first day.
    """
    mean = F.avg(series.value).over(
        series.timeline.rowsBetween(-rule.baseline_days, -1)
    )
    baseline_df = dense.withColumn(rule.baseline_column, mean)
    return baseline_df.withColumn(
        "threshold", F.col(rule.baseline_column) * rule.factor
    )


def future_values(
    dense: DataFrame,
    rule: ChurnRule = DEFAULT_RULE,
    series: SeriesColumns = VIEWS_SERIES,
) -> DataFrame:
    """Add one lead column per day of the horizon; values past the key's last day are null."""
    return dense.withColumns(
        {
            f"{FUTURE_PREFIX}{offset}": F.lead(series.value, offset).over(
                series.timeline
            )
            for offset in range(1, rule.horizon + 1)
        }
    )


def future_min(
    dense: DataFrame,
    rule: ChurnRule = DEFAULT_RULE,
    series: SeriesColumns = VIEWS_SERIES,
) -> DataFrame:
    """Add the minimum view count over the horizon, which is null on the key's last day."""
    return dense.withColumn(FUTURE_MIN, _min_over_horizon(rule.horizon, series))


def add_churn_label(
    dense: DataFrame,
    rule: ChurnRule = DEFAULT_RULE,
    full_horizon: bool = False,
    series: SeriesColumns = VIEWS_SERIES,
) -> DataFrame:
    """Return the feature table with ``churn`` labels, excluding each key's first and last day.

    A single day at or below the threshold counts as churn even if traffic recovers, including 0
    views against a threshold of 0. Days near the end of a key's date range are labelled using a
    partial horizon, or dropped if ``full_horizon`` is set.
    """
    windowed_df = dense.select(series.columns)
    for add_columns in (future_values, future_min, trailing_mean):
        windowed_df = add_columns(windowed_df, rule, series)
    required_future_col = (
        f"{FUTURE_PREFIX}{rule.horizon}" if full_horizon else FUTURE_MIN
    )
    return windowed_df.dropna(
        subset=[rule.baseline_column, required_future_col]
    ).select(
        *series.columns,
        rule.baseline_column,
        *filter(looks_ahead, windowed_df.columns),
        "threshold",
        (F.col(FUTURE_MIN) <= F.col("threshold")).cast("int").alias("churn"),
    )


def build_feature_table(
    daily_df: DataFrame,
    rule: ChurnRule = DEFAULT_RULE,
    series: SeriesColumns = VIEWS_SERIES,
) -> DataFrame:
    """Fill gaps in a daily series and build the labelled feature table in a single shuffle."""
    return add_churn_label(fill_gaps(daily_df, series=series), rule, series=series)


def with_actual_churn(
    baseline_df: DataFrame,
    actuals_df: DataFrame,
    rule: ChurnRule = DEFAULT_RULE,
    series: SeriesColumns = VIEWS_SERIES,
) -> DataFrame:
    """Add the ground-truth ``actual_churn`` label using the subsequent views in ``actuals_df``.

    ``baseline_df`` has one day per key, with its trailing mean. Horizon days missing from
    ``actuals_df`` count as 0 views.
    """
    future_df = actuals_df.select(
        *series.keys, F.col(series.date).alias("_on"), series.value
    )
    min_views = F.when(F.count(series.value) == rule.horizon, F.min(series.value))
    min_views_df = (
        baseline_df.select(series.identity)
        .join(future_df, list(series.keys))
        .filter(F.datediff("_on", series.date).between(1, rule.horizon))
        .groupBy(series.identity)
        .agg(min_views.alias("_lowest"))
    )
    is_churn = F.zeroifnull("_lowest") <= F.col(rule.baseline_column) * rule.factor
    return baseline_df.join(min_views_df, series.identity, "left").select(
        *baseline_df.columns, is_churn.cast("int").alias("actual_churn")
    )


def get_labelled_keys(
    daily_df: DataFrame, series: SeriesColumns = VIEWS_SERIES
) -> DataFrame:
    """Return the keys that :func:`build_feature_table` would output, without computing labels."""
    spans_df = compute_key_spans(daily_df, series)
    return spans_df.filter(F.datediff("end_date", "start_date") > 1).select(
        *series.keys
    )


def find_label_changes(
    daily_df: DataFrame,
    incoming_df: DataFrame,
    rule: ChurnRule = DEFAULT_RULE,
    series: SeriesColumns = VIEWS_SERIES,
) -> DataFrame:
    """Return the labels ``added`` or ``flipped`` by adding ``incoming_df`` to ``daily_df``.

    The old and new versions of each key's series are labelled in the same partition, so comparing
    them needs no join. ``daily_df`` is counted to size the partitions, so materialize it first.
    """
    existing_df = daily_df.select(*series.columns, F.lit(False).alias("_is_added"))
    totals_df, added_count = materialize_with_aggregate(
        aggregate_daily(incoming_df, series), F.count("*")
    )
    added_df = totals_df.withColumn("_is_added", F.lit(True))
    # An incoming row can change labels up to one horizon before its key's previous row. Skip rows
    # that precede the baseline windows of those labels, and keys with no incoming rows.
    impact_window = series.timeline.rowsBetween(
        Window.unboundedPreceding, rule.horizon + rule.baseline_days + 1
    )
    versions = F.when(F.col("_is_added"), F.lit([True])).otherwise(F.lit([False, True]))
    versioned_df = (
        spread(
            existing_df.unionByName(added_df),
            series.keys,
            rows=2 * daily_df.count() + added_count,
        )
        .withColumn("_matters", F.max("_is_added").over(impact_window))
        .filter("_matters")
        .withColumn("_is_new", F.explode(versions))
    )
    versioned_series = replace(series, keys=(*series.keys, "_is_new"))
    is_new = F.col("_is_new")
    old_churn = F.col("old_churn")
    new_churn = F.col("new_churn")
    return (
        build_feature_table(
            aggregate_daily(versioned_df, versioned_series), rule, versioned_series
        )
        .groupBy(series.identity)
        .agg(
            F.max(F.when(~is_new, F.col("churn"))).alias("old_churn"),
            F.max(F.when(is_new, F.col("churn"))).alias("new_churn"),
        )
        .filter(~old_churn.eqNullSafe(new_churn))
        .withColumn(
            "change_type", F.when(old_churn.isNull(), "added").otherwise("flipped")
        )
    )


def compute_rule_sensitivity(
    dense: DataFrame,
    horizons: Sequence[int] = (3, 7, 14, 30),
    factor_percents: Sequence[int] = (10, 30, 50),
    baseline_days: int = DEFAULT_RULE.baseline_days,
    series: SeriesColumns = VIEWS_SERIES,
) -> DataFrame:
    """Count churn days and churned keys for each (horizon, factor) pair in a single pass."""
    rule = ChurnRule(baseline_days)
    horizon_mins = {
        f"_low_{horizon}": _min_over_horizon(horizon, series) for horizon in horizons
    }
    windowed_df = trailing_mean(dense.withColumns(horizon_mins), rule, series)
    param_grid = {
        f"_churn_{h}_{p}": (h, p) for h, p in product(horizons, factor_percents)
    }

    def is_churn(horizon: int, percent: int) -> Column:
        return F.col(f"_low_{horizon}") <= F.col(rule.baseline_column) * (percent / 100)

    key_counts_df = (
        windowed_df.dropna(subset=[rule.baseline_column, *horizon_mins])
        .groupBy(*series.keys)
        .agg(
            F.count("*").alias("_days"),
            *(
                F.count_if(is_churn(*params)).alias(name)
                for name, params in param_grid.items()
            ),
        )
    )
    return key_counts_df.select(
        explode_rows(
            {
                "horizon_days": horizon,
                "factor_percent": percent,
                "labelled_rows": sum_or_zero("_days"),
                "churn_rows": sum_or_zero(name),
                "churn_domains": F.count_if(F.col(name) > 0),
            }
            for name, (horizon, percent) in param_grid.items()
        )
    ).withColumn("churn_rate", F.try_divide("churn_rows", "labelled_rows"))
