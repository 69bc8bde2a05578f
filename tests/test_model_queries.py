"""Tests for the built-in model queries on the sample data, mostly with small ensembles."""

import math
from collections import defaultdict
from pathlib import Path
from statistics import fmean

import pytest

from ebbtide.jobs.modelling import TrainingSet
from ebbtide.model.boosting import BoostingParams
from ebbtide.operators.features import get_feature_names
from ebbtide.plans import churn_sql, modelling
from ebbtide.plans.inputs import daily_counts
from ebbtide.plans.preparation_sql import MODEL_INPUT_MATRIX, TIME_SPLIT
from tests.large_fits import force_cell_boosting
from tests.support import (
    assert_matches_sql,
    brute_force_average_precision,
    brute_force_auc,
    get_physical_plan,
    rows,
    run_sql,
)

SMALL_BOOSTING_PARAMS = BoostingParams(rounds=3)
LABEL_COLUMNS = ("domain_code", "event_date", "churn")


@pytest.fixture(scope="module")
def labels(sample_dir):
    return sorted(
        run_sql(
            f"SELECT {', '.join(LABEL_COLUMNS)} FROM ({MODEL_INPUT_MATRIX})", sample_dir
        )[1]
    )


@pytest.fixture(scope="module")
def full_model(spark, sample_dir):
    return TrainingSet.from_daily(daily_counts(spark, sample_dir)).fit()


@pytest.fixture
def with_full_model(full_model, monkeypatch):
    """Reuse one fitted 100-tree model so that each query does not have to retrain it."""
    monkeypatch.setattr(TrainingSet, "fit", lambda *_: full_model)


def assert_low_traffic_days_score_higher(pairs):
    low_traffic_scores, high_traffic_scores = (
        [score for views, score in pairs if (views < 10) == is_low] for is_low in (1, 0)
    )
    assert fmean(low_traffic_scores) > fmean(high_traffic_scores)


def assert_scores_meet_min_auc(scored_df, expected_labels, min_auc):
    actual = rows(scored_df, *LABEL_COLUMNS, "risk_score")
    assert [row[:3] for row in actual] == expected_labels
    assert all(0 <= risk <= 1 for *_, risk in actual)
    assert brute_force_auc([(risk, churn) for *_, churn, risk in actual]) >= min_auc


@pytest.mark.parametrize(
    "query", [modelling.final_model_scores, modelling.out_of_fold_scores]
)
def test_every_labelled_day_is_scored(spark, sample_dir, labels, query):
    assert_scores_meet_min_auc(
        query(spark, sample_dir, SMALL_BOOSTING_PARAMS), labels, min_auc=0.8
    )


def test_holdout_scores_cover_only_test_period(spark, sample_dir, tmp_path):
    test_labels = sorted(
        row[:3] for row in run_sql(TIME_SPLIT, sample_dir)[1] if row[3] == "test"
    )
    scored_df = modelling.holdout_scores(
        spark, sample_dir, SMALL_BOOSTING_PARAMS, str(tmp_path)
    )
    assert_scores_meet_min_auc(scored_df, test_labels, min_auc=0.65)
    pairs = rows(scored_df, "risk_score", "churn")
    report_df = spark.read.parquet(f"{tmp_path}/reports/holdout")
    assert rows(report_df, "row_count", "roc_auc", "average_precision") == [
        pytest.approx(
            (len(pairs), brute_force_auc(pairs), brute_force_average_precision(pairs))
        )
    ]


def test_holdout_scores_are_unchanged_with_cell_boosting(
    spark, sample_dir, monkeypatch
):
    def collect_scores():
        scored_rows = rows(
            modelling.holdout_scores(spark, sample_dir, SMALL_BOOSTING_PARAMS),
            *LABEL_COLUMNS,
            "risk_score",
        )
        return {row[:3]: row[3] for row in scored_rows}

    expected = collect_scores()
    force_cell_boosting(monkeypatch)
    assert collect_scores() == pytest.approx(expected, abs=1e-12)


def test_end_to_end_run_publishes_predictions_and_reports(
    spark, sample_dir, labels, tmp_path
):
    explanation_df = modelling.tuned_model_explanation(
        spark, sample_dir, SMALL_BOOSTING_PARAMS, str(tmp_path)
    )
    predictions_df = spark.read.parquet(f"{tmp_path}/predictions")
    decoded_df = predictions_df.withColumnRenamed("domain_code_original", "domain_code")
    assert_scores_meet_min_auc(decoded_df, labels, min_auc=0.8)
    assert predictions_df.filter("predicted_churn <> int(risk_score >= 0.5)").isEmpty()
    report_row_counts = {
        report_dir.name: spark.read.parquet(str(report_dir)).count()
        for report_dir in Path(tmp_path, "reports").iterdir()
    }
    assert (
        min(
            report_row_counts.pop(name)
            for name in ("pr_curve", "roc_curve", "shapley_summary")
        )
        > 2
    )
    assert report_row_counts == {
        "key_uniqueness": 1,
        "class_balance": 1,
        "cross_validation": 20,
        "evaluation": 1,
        "confusion_matrix": 4,
        "classification": 5,
        "score_histogram": 50,
        "shapley_importance": 10,
        "shapley_values": 10 * len(labels),
    }

    log_odds = defaultdict(float)
    for row in explanation_df.collect():
        log_odds[row.domain_code, row.event_date] += (
            row.contribution + row.base_value / 10
        )
    published_scores = rows(decoded_df, "domain_code", "event_date", "risk_score")
    expected = {
        (code, date): math.log(risk / (1 - risk))
        for code, date, risk in published_scores
    }
    assert log_odds == pytest.approx(expected)
    best_candidate_df = spark.read.parquet(
        f"{tmp_path}/reports/cross_validation"
    ).filter("is_best")
    param_columns = ("learning_rate", "max_depth")
    assert set(rows(explanation_df, *param_columns)) == set(
        rows(best_candidate_df, *param_columns)
    )


def test_dashboard_outputs_use_consistent_labels(spark, sample_dir, labels, tmp_path):
    overview_df = modelling.dashboard_refresh(
        spark, sample_dir, SMALL_BOOSTING_PARAMS, str(tmp_path), 0.3
    )
    without_predictions_df = overview_df.drop("risk_score", "predicted_churn")
    assert_matches_sql(without_predictions_df, churn_sql.DOMAIN_OVERVIEW, sample_dir)
    assert overview_df.filter("predicted_churn <> int(risk_score >= 0.3)").isEmpty()
    assert_low_traffic_days_score_higher(rows(overview_df, "count_views", "risk_score"))
    for panel in ("churn_funnel", "cohort_matrix"):
        panel_df = spark.read.parquet(f"{tmp_path}/{panel}")
        assert_matches_sql(panel_df, getattr(churn_sql, panel.upper()), sample_dir)
    predictions_df = spark.read.parquet(f"{tmp_path}/model/predictions")
    confusion_df = spark.read.parquet(
        f"{tmp_path}/model/reports/confusion_matrix"
    ).filter("n > 0")
    assert predictions_df.count() == len(labels)
    assert rows(confusion_df) == rows(
        predictions_df.groupBy("churn", "predicted_churn").count()
    )


def test_forecast_is_evaluated_against_next_month_outcomes(spark, sample_dir, tmp_path):
    backtest_df = modelling.next_month_forecast(
        spark, sample_dir, SMALL_BOOSTING_PARAMS, str(tmp_path)
    )
    outcomes_df = backtest_df.drop("risk_score", "predicted_churn")
    assert_matches_sql(outcomes_df, churn_sql.NEXT_MONTH_OUTCOMES, sample_dir)
    assert rows(spark.read.parquet(f"{tmp_path}/forecast")) == rows(
        backtest_df.drop("actual_churn")
    )
    reported_auc = spark.read.parquet(f"{tmp_path}/reports/ranking").first().roc_auc
    assert reported_auc == pytest.approx(
        brute_force_auc(rows(backtest_df, "risk_score", "actual_churn"))
    )


def test_low_traffic_domains_have_higher_current_risk(
    spark, sample_dir, with_full_model
):
    current_scores_df = modelling.current_risk_scores(spark, sample_dir)
    assert_low_traffic_days_score_higher(
        rows(current_scores_df, "count_views", "risk_score")
    )


def test_traffic_features_have_highest_importance(spark, sample_dir, with_full_model):
    traffic_features = ("count_views", "avg_views_past_3d", "threshold")
    shapley_df = modelling.shapley_importance(spark, sample_dir)
    mean_abs_shapley = dict(rows(shapley_df, "feature", "mean_abs_shapley"))
    assert sum(mean_abs_shapley.pop(name) for name in traffic_features) > max(
        mean_abs_shapley.values()
    )
    permutation_df = modelling.permutation_importance(spark, sample_dir)
    rows_by_feature = {row.feature: row for row in permutation_df.collect()}
    assert rows_by_feature["threshold"].baseline_ap >= 0.6
    assert max(rows_by_feature[name].importance for name in traffic_features) > 0.02


@pytest.mark.parametrize("query", [modelling.grid_search_ap, modelling.grid_search_auc])
def test_grid_search_evaluates_four_candidates_on_five_folds(
    spark, sample_dir, labels, query
):
    scores = query(spark, sample_dir, BoostingParams(rounds=1)).collect()
    param_grid = [(0.05, 4), (0.05, 6), (0.1, 4), (0.1, 6)]
    assert [row[:4] for row in scores] == [
        (candidate, fold, *param_grid[candidate])
        for candidate in range(4)
        for fold in range(5)
    ]
    assert sum(row.fold_rows for row in scores if row.is_best) == len(labels)


def test_early_stopping_selects_single_best_round(spark, sample_dir):
    curve = rows(modelling.early_stopping_rounds(spark, sample_dir))
    best_row = max(curve, key=lambda row: row[1])
    assert [row for row in curve if row[2]] == [best_row]
    assert [round_number for round_number, _, _ in curve] == list(
        range(1, min(best_row[0] + 50, 100) + 1)
    )
    assert best_row[1] >= 0.8 and best_row[1] > curve[0][1]


def test_shapley_values_sum_to_log_odds_on_edge_case_data(spark, odd_dir):
    shapley_rows = rows(modelling.shapley_values(spark, odd_dir, SMALL_BOOSTING_PARAMS))
    assert len(shapley_rows) == len(run_sql(MODEL_INPUT_MATRIX, odd_dir)[1])
    for _, _, _, risk, *contributions in shapley_rows:
        assert len(contributions) == 11
        assert sum(contributions) == pytest.approx(math.log(risk / (1 - risk)))


@pytest.mark.parametrize(
    ("query", "row_count"),
    [
        (modelling.shapley_importance, "rows_explained"),
        (modelling.shapley_summary, "row_count"),
        (modelling.permutation_importance, "rows_scored"),
    ],
)
def test_each_feature_is_evaluated_on_all_rows(
    spark, sample_dir, labels, query, row_count
):
    counts_df = (
        query(spark, sample_dir, SMALL_BOOSTING_PARAMS)
        .groupBy("feature")
        .sum(row_count)
    )
    assert rows(counts_df) == [
        (name, len(labels)) for name in sorted(get_feature_names())
    ]


def test_each_domain_has_three_risk_reasons_and_current_score(
    spark, sample_dir, labels
):
    latest_label_dates = {domain: date for domain, date, _ in labels}
    reasons_df = modelling.risk_reasons(spark, sample_dir, SMALL_BOOSTING_PARAMS)
    assert rows(reasons_df, "domain_code", "event_date", "reason_rank") == [
        (*key, rank) for key in latest_label_dates.items() for rank in (1, 2, 3)
    ]
    current_scores_df = modelling.current_risk_scores(
        spark, sample_dir, SMALL_BOOSTING_PARAMS
    )
    assert rows(current_scores_df.selectExpr("domain_code", "event_date - 1")) == list(
        latest_label_dates.items()
    )


def test_risk_reasons_limit_to_latest_days_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        modelling.risk_reasons(spark, sample_dir, BoostingParams(rounds=1))
    )
    _, pre_shuffle_plan = plan.split("Exchange ")
    assert "WindowGroupLimit" in pre_shuffle_plan
