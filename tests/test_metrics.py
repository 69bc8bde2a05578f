"""Tests for evaluation curves and metrics against hand-computed and brute-force results."""

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbtide.operators import metrics
from ebbtide.plans.evaluation import approx_ranking_metrics
from ebbtide.plans.inputs_sql import VALID_SCORES
from tests.support import (
    assert_same_rows,
    brute_force_average_precision,
    brute_force_auc,
    rows,
    run_sql,
    table,
)

EXAMPLE_SCORES = [
    (0.9, 1),
    (0.8, 1),
    (0.7, 0),
    (0.6, 1),
    (0.4, 0),
    (0.4, 0),
    (0.2, 0),
    (0.1, 0),
]
INVALID_SCORES = [(-0.1, 1), (1.1, 0), (math.nan, 1), (None, 0)]


def scores(spark, pairs):
    return metrics.filter_valid_scores(
        table(spark, pairs, "risk_score double, churn int")
    )


@pytest.fixture
def scored(spark):
    return scores(spark, EXAMPLE_SCORES + INVALID_SCORES)


def test_auc_average_precision_and_best_f1_threshold(scored):
    assert metrics.roc_auc(scored).first()[0] == pytest.approx(14 / 15)
    assert metrics.average_precision(scored).first()[0] == pytest.approx(11 / 12)
    assert_same_rows(rows(metrics.find_best_f1_threshold(scored)), [(6 / 7, 0.6, 0.4)])


def test_roc_curve_drops_only_points_between_equal_steps(spark):
    scored_df = scores(spark, [(0.9, 1), (0.8, 1), (0.7, 1), (0.6, 0), (0.5, 0)])
    assert rows(metrics.roc_curve(scored_df), "tp", "fp") == [
        (0, 0),
        (1, 0),
        (3, 0),
        (3, 2),
    ]
    assert metrics.roc_curve(scored_df, drop_intermediate=False).count() == 6


def test_curves_without_positive_labels(spark):
    scored_df = scores(spark, [(0.2, 0), (0.7, 0)])
    assert rows(metrics.pr_curve(scored_df)) == [
        (0.2, 0, 2, 0, 1),
        (0.7, 0, 1, 0, 1),
        (None, 0, 0, 1, 0),
    ]
    assert rows(metrics.roc_curve(scored_df), "fpr", "tpr") == [
        (0, None),
        (0.5, None),
        (1, None),
    ]
    assert rows(metrics.build_evaluation_report(scored_df)) == [
        (2, 0, 0.2, 0.2, 0, 2, 0, 0, None, None)
    ]


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.floats(0, 1) | st.sampled_from([0.25, 0.5]), st.integers(0, 1))
    )
)
def test_ranking_metrics_match_brute_force(spark, pairs):
    churn_count = sum(churn for _, churn in pairs)
    assert_same_rows(
        rows(metrics.compute_ranking_metrics(scores(spark, pairs))),
        [
            (
                len(pairs),
                churn_count,
                brute_force_auc(pairs),
                brute_force_average_precision(pairs),
            )
        ],
    )


def test_ranking_metrics_do_not_overflow_on_billions_of_rows(spark):
    large_count = 10**10
    data = [(0.9, 3 * large_count, large_count), (0.1, large_count, 3 * large_count)]
    counts_df = table(spark, data, "threshold double, pos bigint, neg bigint")
    metrics_df = metrics.accumulate_counts(counts_df).agg(
        *metrics.ranking_metric_aggs()
    )
    assert rows(metrics_df) == [(8 * large_count, 4 * large_count, 0.75, 0.6875)]


def assert_within_tolerance(approx_df, pairs):
    [(row_count, churn_count, auc, avg_precision)] = rows(approx_df)
    assert (row_count, churn_count) == (len(pairs), sum(churn for _, churn in pairs))
    assert auc == pytest.approx(brute_force_auc(pairs), abs=0.002)
    assert avg_precision == pytest.approx(
        brute_force_average_precision(pairs), abs=0.005
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
def test_approx_ranking_metrics_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, pairs = run_sql(f"SELECT risk_score, churn FROM ({VALID_SCORES})", data_dir)
    assert_within_tolerance(approx_ranking_metrics(spark, data_dir), pairs)
