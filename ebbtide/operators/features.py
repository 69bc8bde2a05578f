"""Build leakage-free model input from the feature table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.dates import CALENDAR_PARTS, utc_date
from ebbtide.operators.labels import DEFAULT_RULE, ChurnRule, looks_ahead, trailing_mean
from ebbtide.operators.series import (
    VIEWS_SERIES,
    fill_gaps,
    get_latest_rows,
    get_recent_rows,
)


def get_calendar_column_names(date_col: str = VIEWS_SERIES.date) -> list[str]:
    """Return the column names that :func:`add_calendar_features` adds for ``date_col``."""
    return [f"{date_col}_{part}" for part in CALENDAR_PARTS]


def get_feature_names(rule: ChurnRule = DEFAULT_RULE) -> tuple[str, ...]:
    """Return the names of the ten model features, all available by the end of the scored day."""
    return (
        "domain_id",
        VIEWS_SERIES.value,
        rule.baseline_column,
        "threshold",
        *get_calendar_column_names(),
    )


def drop_future_columns(features: DataFrame) -> DataFrame:
    """Drop the look-ahead columns used to derive the label, to prevent target leakage."""
    return features.drop(*filter(looks_ahead, features.columns))


def add_calendar_features(
    df: DataFrame, date_cols: Sequence[str] = (VIEWS_SERIES.date,)
) -> DataFrame:
    """Add calendar features for date, timestamp or string columns; invalid strings yield nulls."""
    dtypes = dict(df.dtypes)
    for name in date_cols:
        date = (
            utc_date(name)
            if dtypes[name] == "timestamp"
            else F.col(name).try_cast("date")
        )
        date_parts = (extract_part(date) for extract_part in CALENDAR_PARTS.values())
        df = df.withColumns(
            dict(zip(get_calendar_column_names(name), date_parts, strict=True))
        )
    return df


def build_model_input(
    df: DataFrame, dictionary_df: DataFrame, rule: ChurnRule = DEFAULT_RULE
) -> DataFrame:
    """Return each row's domain code, date, ten features and ``churn`` label, if present.

    Domains missing from ``dictionary_df`` have no ID and are dropped.
    """
    label_cols = ["churn"] if "churn" in df.columns else []
    encoded_df = drop_future_columns(df).join(dictionary_df, "domain_code")
    return add_calendar_features(encoded_df).select(
        *VIEWS_SERIES.identity, *get_feature_names(rule), *label_cols
    )


def get_latest_day_features(
    daily_df: DataFrame, rule: ChurnRule = DEFAULT_RULE
) -> DataFrame:
    """Return each domain's latest day (not yet labelled) with its trailing mean and threshold."""
    return get_latest_rows(
        trailing_mean(
            fill_gaps(get_recent_rows(daily_df, rule.baseline_days + 1)), rule
        )
    )
