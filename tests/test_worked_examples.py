"""Tests against hand-computed results for a few synthetic domains."""

import pytest

from ebbtide.operators import engagement, metrics
from ebbtide.operators.leakage import build_leakage_report
from ebbtide.operators.mitigation import mitigate_quirks
from ebbtide.plans import churn
from tests.odd_tables import write_data_dir
from tests.support import (
    assert_same_rows,
    make_daily_rows,
    make_daily_df,
    day,
    rows,
    count_shuffles,
    table,
)

SCORE_LABEL_PAIRS = [
    (0.9, 1),
    (0.8, 0),
    (0.8, 1),
    (0.6, 1),
    (0.4, 0),
    (0.3, 1),
    (0.2, 0),
    (0.1, 0),
]


@pytest.fixture
def scored(spark):
    return table(spark, SCORE_LABEL_PAIRS, "risk_score double, churn int")


def test_survival_curve_treats_dropout_as_censored_or_churned(spark, tmp_path):
    # All domains enter on day 2. A first drop on day 10 or 12 is first labelled churn on day 3 or 5.
    views = {
        "steady": [10] * 14,
        "early_dip": [10] * 9 + [0] + [10] * 4,
        "later_dip": [10] * 11 + [0] + [10] * 2,
        "vanished": [10] * 5,
    }
    data_dir = write_data_dir(tmp_path, {"daily_counts": make_daily_rows(views)})
    assert rows(churn.survival_curve(spark, data_dir)) == [
        (1, 4, 1, 0, 3 / 4),
        (2, 3, 0, 1, 3 / 4),
        (3, 2, 1, 0, 3 / 8),
        (11, 1, 0, 1, 3 / 8),
    ]
    dropout_as_churn_curve = rows(
        churn.survival_curve(spark, data_dir, count_vanished=True)
    )
    assert_same_rows(
        dropout_as_churn_curve,
        [
            (0, 4, 1, 0, 0.75),
            (1, 3, 1, 0, 0.5),
            (3, 2, 1, 0, 0.25),
            (11, 1, 0, 1, 0.25),
        ],
    )


def test_each_traffic_drop_produces_one_churn_episode(spark, tmp_path):
    views = {"aa": [10] * 9 + [1] + [10] * 14 + [0, 10], "bb": [10] * 26}
    data_dir = write_data_dir(tmp_path, {"daily_counts": make_daily_rows(views)})
    assert rows(churn.churn_episodes(spark, data_dir)) == [
        ("aa", day(3), day(9), 7, 70),
        ("aa", day(18), day(24), 7, 70),
    ]


def test_growth_accounting_over_three_weeks(spark):
    def make_views(*active_days):
        return [int(day_number in active_days) for day_number in range(1, 21)]

    views = {
        "aa": make_views(6, 7, 13, 20),
        "bb": make_views(12, 20),
        "cc": make_views(19),
    }
    assert rows(engagement.compute_growth_accounting(make_daily_df(spark, views))) == [
        (day(6), 2, 0, 0, 0),
        (day(13), 1, 1, 0, 1),
        (day(20), 0, 1, 1, 1),
    ]


def test_cumulative_gains_include_tied_scores(scored):
    assert_same_rows(
        rows(metrics.compute_cumulative_gains(scored, step_percent=25)),
        [
            (25, 0.8, 3, 2, 0.5, 4 / 3),
            (50, 0.6, 4, 3, 0.75, 1.5),
            (75, 0.3, 6, 4, 1.0, 4 / 3),
            (100, 0.1, 8, 4, 1.0, 1.0),
        ],
    )


def test_counts_beyond_double_precision_are_ranked_exactly(spark):
    data = [("aa", day(1), 2**53, 1), ("aa", day(2), 2**53 + 1, 0)]
    schema = "domain_code string, event_date date, count_views bigint, churn int"
    assert rows(build_leakage_report(table(spark, data, schema))) == [
        ("count_views", False, 2, 1.0)
    ]


def test_outage_is_imputed_and_spike_is_capped(spark):
    # The 16 non-outage days have a mean of 20 and a standard deviation of 40, so the cap is 140.
    views = [170, *[10] * 6, None, *[10] * 9]
    adjusted_df = mitigate_quirks(make_daily_df(spark, {"aa": views}))
    wednesday_mean = (140 + 10) / 2
    mean = (140 + 15 * 10) / 16
    assert_same_rows(
        [row[1:] for row in rows(adjusted_df) if row[1].day in (1, 2, 8)],
        [
            (
                day(1),
                170,
                False,
                True,
                140,
                wednesday_mean / mean,
                140 * mean / wednesday_mean,
            ),
            (day(2), 10, False, False, 10, 10 / mean, mean),
            (day(8), 0, True, False, wednesday_mean, wednesday_mean / mean, mean),
        ],
    )
    assert count_shuffles(adjusted_df) == 1
