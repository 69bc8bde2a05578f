"""Tests for latest-day features, using synthetic histories."""

import random

import pytest

from ebbtide.operators.features import get_latest_day_features
from ebbtide.operators.labels import DEFAULT_RULE, ChurnRule, trailing_mean
from ebbtide.operators.series import fill_gaps, get_latest_rows
from ebbtide.sources import schemas
from tests.support import (
    make_daily_rows,
    day,
    get_physical_plan,
    random_histories,
    rows,
    table,
)


@pytest.mark.parametrize("rule", [DEFAULT_RULE, ChurnRule(baseline_days=9)])
def test_latest_day_features_shuffle_only_recent_rows(spark, rule):
    history = make_daily_rows(random_histories(random.Random(4), domains=200))
    rows_with_nulls = [
        (None, day(1), 5),
        (None, day(3), 7),
        ("d1", None, 2),
        ("d2", day(70), None),
    ]
    daily_df = table(
        spark,
        [*history, *history[::7], *rows_with_nulls, ("undated", None, 1)],
        schemas.DAILY,
    )
    latest_df = get_latest_day_features(daily_df, rule)
    assert f"{rule.baseline_days + 1}, Partial" in get_physical_plan(latest_df)
    assert rows(latest_df) == rows(
        get_latest_rows(trailing_mean(fill_gaps(daily_df), rule))
    )
