"""Anomaly detection for daily totals and per-key detection of unusually high counts."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.columns import evaluate_once, let
from ebbtide.functions.sigma import DEFAULT_SIGMAS, array_sigma_bound, sigma_bound
from ebbtide.operators.series import (
    VIEWS_SERIES,
    SeriesColumns,
    build_date_spine,
    compute_key_spans,
)
from ebbtide.sources.scratch import broadcast_if_small

# Matches the schema of ``engagement.daily_views``: a single series aggregated across all keys.
TOTALS_SERIES = SeriesColumns(keys=(), value="dau_views")


def find_zero_days(
    totals_df: DataFrame, series: SeriesColumns = TOTALS_SERIES
) -> DataFrame:
    """Return the rows whose daily total is 0."""
    return totals_df.filter(F.col(series.value) == 0)


def missing_days(
    totals_df: DataFrame, series: SeriesColumns = TOTALS_SERIES
) -> DataFrame:
    """Return the dates missing between the first and last observed date."""
    date_spine_df = build_date_spine(
        compute_key_spans(totals_df, series), series=series
    )
    return date_spine_df.join(totals_df, series.identity, "left_anti")


def is_spike(
    totals_df: DataFrame,
    sigmas: float = DEFAULT_SIGMAS,
    series: SeriesColumns = TOTALS_SERIES,
) -> Column:
    """Return whether a total is more than ``sigmas`` standard deviations above the overall mean."""
    return (
        F.col(series.value)
        > totals_df.agg(sigma_bound(series.value, sigmas).limit).scalar()
    )


def spikes(
    totals_df: DataFrame,
    sigmas: float = DEFAULT_SIGMAS,
    series: SeriesColumns = TOTALS_SERIES,
) -> DataFrame:
    """Return spike days. A spike inflates its own cutoff, so none is detected in ten days or fewer."""
    return totals_df.filter(is_spike(totals_df, sigmas, series))


def weekday_seasonality(
    totals_df: DataFrame, series: SeriesColumns = TOTALS_SERIES
) -> DataFrame:
    """Compute the mean daily total for each ``weekday``, with Monday as 0."""
    weekday = F.weekday(series.date).alias("weekday")
    return totals_df.groupBy(weekday).agg(F.avg(series.value).alias("avg_views"))


def build_anomaly_report(
    totals_df: DataFrame, series: SeriesColumns = TOTALS_SERIES
) -> DataFrame:
    """Report zero days, missing days, spikes and seasonality as ``kind``, ``item``, ``value`` rows.

    ``totals_df`` is scanned once per kind, so pass a materialized table.
    """
    date_col = F.col(series.date)
    total_col = F.col(series.value)
    findings = {
        "sparsity_zero_views": find_zero_days(totals_df, series).select(
            date_col, total_col
        ),
        "sparsity_missing_days": missing_days(totals_df, series).select(
            date_col, F.lit(None)
        ),
        "spikes": spikes(totals_df, series=series).select(date_col, total_col),
        "seasonality": weekday_seasonality(totals_df, series),
    }
    section_dfs = (
        df.toDF("item", "value").select(
            F.lit(kind).alias("kind"),
            F.col("item").cast("string"),
            F.col("value").cast("double"),
        )
        for kind, df in findings.items()
    )
    return reduce(DataFrame.unionByName, section_dfs)


def find_outliers(
    df: DataFrame,
    keys: Sequence[str] = VIEWS_SERIES.keys,
    value_col: str = VIEWS_SERIES.value,
    sigmas: float = DEFAULT_SIGMAS,
) -> DataFrame:
    """Return the rows whose count exceeds the ``cutoff`` for their key.

    Keys may be heavily skewed, so cutoffs are aggregated and joined back; a window would put
    all of a key's rows in one task. Only keys that have an outlier are joined.
    """
    key_stats_df = df.groupBy(*keys).agg(
        sigma_bound(value_col, sigmas).alias("_bound"),
        F.max(value_col).alias("_highest"),
    )
    bounds_df = (
        evaluate_once(
            key_stats_df, cutoff=F.col("_bound.cutoff"), _limit=F.col("_bound.limit")
        )
        .filter(F.col("_highest") > F.col("_limit"))
        .select(*keys, "cutoff", "_limit")
    )
    return (
        df.join(broadcast_if_small(bounds_df), list(keys))
        .filter(F.col(value_col) > F.col("_limit"))
        .select(*df.columns, "cutoff")
    )


def find_spikes_by_sigma_clipping(
    daily_df: DataFrame,
    sigmas: float = DEFAULT_SIGMAS,
    series: SeriesColumns = VIEWS_SERIES,
) -> DataFrame:
    """Return each key's spike days, including those masked by larger spikes.

    Counts above the cutoff are removed and the cutoff is recomputed until nothing more is
    removed. Removed rows are returned with their ``round_no`` and that round's ``cutoff``. Each
    key has at most one row per day, so all its rounds run on one array after a single shuffle.
    """
    history_df = daily_df.groupBy(*series.keys).agg(
        F.collect_list(F.struct(series.date, series.value)).alias("_days")
    )
    bounds_df = evaluate_once(
        history_df, _bounds=_sigma_clipping_bounds(F.col("_days")[series.value], sigmas)
    )
    final_limit = F.element_at("_bounds", -1).limit
    spike_days = F.filter("_days", lambda day: day[series.value] > final_limit)
    # Limits never increase between rounds, so the rounds that a count passes always come first.
    rounds_passed = F.size(
        F.filter("_bounds", lambda bound: F.col(series.value) <= bound.limit)
    )
    return bounds_df.select(*series.keys, "_bounds", F.inline(spike_days)).select(
        *series.columns,
        (rounds_passed + 1).alias("round_no"),
        F.get("_bounds", rounds_passed).cutoff.alias("cutoff"),
    )


def _sigma_clipping_bounds(counts: Column, sigmas: float) -> Column:
    """Return the bound for each clipping round, ending with the first round that removes nothing."""

    def build_state(remaining: Column, bounds: Column) -> Column:
        return F.struct(remaining.alias("remaining"), bounds.alias("bounds"))

    def run_round(state: Column, _: Column) -> Column:
        def remove_spikes(bound: Column) -> Column:
            inliers = F.filter(state.remaining, lambda count: count <= bound.limit)
            has_spikes = F.array_max(state.remaining) > bound.limit
            return build_state(
                F.when(has_spikes, inliers), F.concat(state.bounds, F.array(bound))
            )

        next_state = let(array_sigma_bound(state.remaining, sigmas), remove_spikes)
        return F.when(state.remaining.isNull(), state).otherwise(next_state)

    # Every round but the last removes a count, so one iteration per count is always enough.
    initial_state = build_state(
        counts, F.array().cast("array<struct<cutoff: double, limit: bigint>>")
    )
    return F.aggregate(
        counts, initial_state, run_round, lambda final_state: final_state.bounds
    )
