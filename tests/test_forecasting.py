"""Tests for selecting the rows to score in a forecast, using synthetic histories."""

import random

import pytest

from ebbtide.jobs.forecasting import active_on_last_date
from ebbtide.operators.labels import NEXT_MONTH_RULE, ChurnRule, trailing_mean
from ebbtide.operators.series import fill_to_end, get_latest_rows
from tests.support import make_daily_df, get_physical_plan, random_histories, rows


@pytest.mark.parametrize("rule", [NEXT_MONTH_RULE, ChurnRule(baseline_days=20)])
def test_active_on_last_date_uses_only_recent_rows(spark, rule):
    daily_df = make_daily_df(spark, random_histories(random.Random(3), domains=300))
    reference_df = get_latest_rows(trailing_mean(fill_to_end(daily_df), rule))
    active_df = active_on_last_date(daily_df, rule)
    assert f"{rule.baseline_days + 1}, Partial" in get_physical_plan(active_df)
    assert (
        rows(active_df)
        == rows(reference_df.filter(f"{rule.baseline_column} > 0"))
        != []
    )
