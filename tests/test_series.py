"""Tests for daily series, churn labels and engagement metrics against hand-computed results."""

import random

import pytest
from pyspark.errors import SparkRuntimeException

from ebbtide.jobs.gold import write_gap_filled
from ebbtide.operators import anomalies, engagement, labels, retention, series, streaks
from ebbtide.plans.engagement import approx_rolling_active_domains
from ebbtide.sources import schemas
from tests.support import (
    assert_same_rows,
    make_daily_df,
    day,
    random_arrivals,
    random_histories,
    rows,
    run_sql,
    count_shuffles,
    table,
)

VIEWS_BY_DOMAIN = {
    "aa": [100] * 9 + [10],
    "bb": [10, 10, 3],
    "cc": [10, 10, 4],
    "dd": [7, 7],
    "ee": [0, 0, 0],
    "gg": [5, 0, 5, None, None, 5, 5],
}


@pytest.fixture
def daily(spark):
    return make_daily_df(spark, VIEWS_BY_DOMAIN)


def collect_domain_values(df, domain, column):
    return [
        value
        for _, value in rows(df.filter(df.domain_code == domain), "event_date", column)
    ]


def compute_brute_force_labels(views_by_domain, rule):
    for domain, views in views_by_domain.items():
        observed_indices = [
            index for index, count in enumerate(views) if count is not None
        ]
        filled_views = (
            [
                count or 0
                for count in views[observed_indices[0] : observed_indices[-1] + 1]
            ]
            if observed_indices
            else []
        )
        for offset in range(1, len(filled_views) - 1):
            baseline_views = filled_views[max(offset - rule.baseline_days, 0) : offset]
            min_future_views = min(filled_views[offset + 1 : offset + 1 + rule.horizon])
            is_churn = (
                min_future_views
                <= sum(baseline_views) / len(baseline_views) * rule.factor
            )
            yield domain, day(observed_indices[0] + offset + 1), int(is_churn)


def test_gaps_are_found_counted_and_filled(daily, tmp_path, caplog):
    with caplog.at_level("INFO", "ebbtide"):
        dense_rows = rows(write_gap_filled(daily, str(tmp_path)))
    assert caplog.messages == ["filled 1 gaps"]
    filled_rows = [row for row in dense_rows if row[3]]
    assert filled_rows == [("gg", day(4), 0, True, 1), ("gg", day(5), 0, True, 2)]
    assert [row[:3] for row in dense_rows if not row[3]] == rows(daily)
    assert [row[:2] for row in dense_rows] == rows(
        series.build_date_spine(series.compute_key_spans(daily))
    )
    assert rows(series.find_gaps(daily)) == [("gg", day(6), 5, day(3), 3)]
    assert rows(series.summarize_missing_dates(daily)) == [
        ("gg", 2, ["2025-01-04", "2025-01-05"])
    ]


def test_fill_gaps_extends_but_never_truncates_date_ranges(daily):
    dense_df = series.fill_gaps(daily, fill=-1, through=day(4))
    assert collect_domain_values(dense_df, "dd", "count_views") == [7, 7, -1, -1]
    assert collect_domain_values(dense_df, "aa", "count_views") == VIEWS_BY_DOMAIN["aa"]


def test_exceeding_max_days_raises_instead_of_dropping_rows(daily):
    assert series.fill_gaps(daily, max_days=3).count() == 28
    with pytest.raises(SparkRuntimeException, match="more than 2 days apart for gg"):
        series.fill_gaps(daily, max_days=2).count()
    with pytest.raises(SparkRuntimeException, match="more than 8 days apart for aa"):
        series.build_date_spine(series.compute_key_spans(daily), max_days=8).count()


@pytest.mark.parametrize(
    ("domain", "flags"),
    [
        pytest.param("aa", [0, 1, 1, 1, 1, 1, 1, 1], id="the horizon is seven days"),
        pytest.param("bb", [1], id="exactly the threshold is churn"),
        pytest.param("cc", [0], id="vanishing is not churn"),
        pytest.param("dd", [], id="two days give no label"),
        pytest.param("ee", [1], id="zero against zero is churn"),
        pytest.param("gg", [1, 1, 1, 0, 0], id="absent days count as zero"),
    ],
)
def test_churn_flags(daily, domain, flags):
    assert (
        collect_domain_values(labels.build_feature_table(daily), domain, "churn")
        == flags
    )


def test_full_horizon_requires_seven_following_days(daily):
    labelled_df = labels.add_churn_label(series.fill_gaps(daily), full_horizon=True)
    assert rows(labelled_df, "domain_code", "event_date") == [
        ("aa", day(2)),
        ("aa", day(3)),
    ]


@pytest.mark.parametrize(
    "rule",
    [labels.DEFAULT_RULE, labels.ChurnRule(1, 1, 0.5), labels.ChurnRule(5, 14, 0.1)],
)
def test_labels_match_brute_force(spark, rule):
    rng = random.Random(1)
    counts = [None, 0, 3, 10, 10, 10, 11, 30, 2**40]
    views = {f"d{n}": rng.choices(counts, k=rng.randrange(1, 30)) for n in range(150)}
    labelled_df = labels.build_feature_table(make_daily_df(spark, views), rule)
    assert rows(labelled_df, "domain_code", "event_date", "churn") == sorted(
        compute_brute_force_labels(views, rule)
    )


@pytest.mark.parametrize("rule", [labels.DEFAULT_RULE, labels.ChurnRule(4, 2, 0.9)])
def test_label_changes_match_full_recompute(spark, rule):
    rng = random.Random(8)
    daily = make_daily_df(spark, random_histories(rng, domains=1000))
    updates_df = table(spark, random_arrivals(rng, domains=1100), schemas.DAILY)
    old_labels, new_labels = (
        {
            (code, date): churn
            for code, date, *_, churn in rows(
                labels.build_feature_table(counts_df, rule)
            )
        }
        for counts_df in (daily, series.aggregate_daily(daily.union(updates_df)))
    )
    assert rows(labels.find_label_changes(daily, updates_df, rule)) == [
        (*key, old_labels.get(key), churn, "flipped" if key in old_labels else "added")
        for key, churn in new_labels.items()
        if old_labels.get(key) != churn
    ]


def test_churn_rule_rejects_zero_horizon():
    with pytest.raises(ValueError, match="at least 1"):
        labels.ChurnRule(horizon=0)


def test_column_names_are_configurable(spark):
    series_columns = series.SeriesColumns(
        keys=("country", "app"), date="on", value="visits"
    )
    data = [
        ("se", app, day(n), count)
        for app in "xy"
        for n, count in ((1, 10), (2, 10), (4, 10))
    ]
    daily = table(spark, data, "country string, app string, on date, visits bigint")
    retention_df = retention.build_retention_base(
        labels.build_feature_table(daily, series=series_columns), series_columns
    )
    assert rows(retention_df.filter("app = 'y'")) == [
        ("se", "y", day(2), 10, 1, day(2)),
        ("se", "y", day(3), 0, 0, day(2)),
    ]


def test_filling_labelling_and_joining_share_one_shuffle(daily):
    assert (
        count_shuffles(
            retention.build_retention_base(labels.build_feature_table(daily))
        )
        == 1
    )
    assert count_shuffles(streaks.add_streak_length(daily)) == 1
    assert count_shuffles(streaks.sessionize(daily)) == 1
    assert count_shuffles(series.summarize_missing_dates(daily)) == 1


def test_streaks_count_rows_or_calendar_days(daily):
    assert collect_domain_values(
        streaks.add_streak_length(daily), "gg", "streak_len"
    ) == [1, 0, 2, 3, 4]
    calendar_streaks_df = streaks.add_streak_length(daily, consecutive=True)
    assert collect_domain_values(calendar_streaks_df, "gg", "streak_len") == [
        1,
        0,
        1,
        0,
        0,
        1,
        2,
    ]


def test_streak_mean_and_lower_median(daily):
    stats = rows(streaks.streak_stats(streaks.add_streak_length(daily)))
    assert_same_rows(
        stats[:3], [(day(1), 5 / 6, 1), (day(2), 8 / 6, 2), (day(3), 2.2, 3)]
    )


def test_period_totals(daily):
    totals = [views for _, views in rows(engagement.daily_views(daily))]
    assert totals == [132, 127, 112, 100, 100, 105, 105, 100, 100, 10]
    assert rows(engagement.weekly_views(daily)) == [(day(-1), 571), (day(6), 420)]
    assert rows(engagement.monthly_views(daily)) == [(day(1), 991)]
    with pytest.raises(ValueError, match="grain"):
        engagement.period_views(daily, grains=["fortnight"])


def test_weekday_profile_and_seasonality_means_differ(daily):
    profile = engagement.weekday_profile(daily).collect()
    assert [row.weekday for row in profile] == list(range(7))
    assert profile[2][1:] == ("Wednesday", pytest.approx(232 / 7))
    assert rows(anomalies.weekday_seasonality(engagement.daily_views(daily)))[2] == (
        2,
        116,
    )


def test_key_trend_is_sorted_by_date(daily):
    trend = series.get_key_trend(daily.repartition(5), "gg").collect()
    assert [row.event_date for row in trend] == [day(n) for n in (1, 2, 3, 6, 7)]
    assert series.get_key_trend(daily, "g.").isEmpty()


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
def test_rolling_active_domains_are_exact_at_low_cardinality(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, daily_rows = run_sql("SELECT * FROM daily_counts", data_dir)
    day_numbers = [(date - day(0)).days for _, date, _ in daily_rows]
    dates = map(
        day, range(min(day_numbers, default=1), max(day_numbers, default=0) + 1)
    )

    def count_active(end_date, window_days):
        return len(
            {
                code
                for code, date, views in daily_rows
                if views and 0 <= (end_date - date).days < window_days
            }
        )

    expected = [
        (date, count_active(date, 1), count_active(date, 7), count_active(date, 30))
        for date in dates
    ]
    assert rows(approx_rolling_active_domains(spark, data_dir)) == expected


def test_rolling_active_domains_are_within_tolerance_at_high_cardinality(spark):
    daily = spark.range(400_000).selectExpr(
        "string(id) AS domain_code",
        "date_add(DATE '2025-01-01', int(id / 10000)) AS event_date",
        "1L AS count_views",
    )
    for day_number, (_, *estimates) in enumerate(
        rows(engagement.estimate_rolling_active_keys(daily)), start=1
    ):
        exact_counts = [
            10_000 * min(day_number, window_days) for window_days in (1, 7, 30)
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.03)
