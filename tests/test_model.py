"""Tests for model training, tuning and explainability on synthetic data with a known signal."""

import math
import random
from dataclasses import replace
from statistics import fmean

import pytest
from pyspark import SparkContext
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array

from ebbtide.jobs.modelling import ModelStore, TrainingSet, score_current
from ebbtide.model import permutation
from ebbtide.model.boosting import BoostingParams, train_gbt
from ebbtide.operators.features import add_calendar_features, get_feature_names
from ebbtide.operators.labels import ChurnRule
from ebbtide.sources.scratch import stored
from tests.large_fits import force_cell_boosting
from tests.support import (
    assert_same_rows,
    brute_force_average_precision,
    make_daily_df,
    day,
    rows,
    table,
)

SMALL_PARAMS = BoostingParams(rounds=5, max_depth=3)
TWO_FEATURE_PARAMS = replace(SMALL_PARAMS, features=("a", "b"), rounds=3)
FEATURES = get_feature_names()


@pytest.fixture(scope="module")
def daily(spark):
    """Build daily views where missing days (churn) occur mostly in low-traffic domains."""
    rng = random.Random(7)

    def make_history(base_views, missing_rate):
        return [
            (
                None
                if rng.random() < missing_rate
                else base_views + rng.randrange(base_views)
            )
            for _ in range(30)
        ]

    views = {f"quiet{n}": make_history(4, 0.3) for n in range(8)}
    views |= {f"busy{n}": make_history(500, 0.005) for n in range(22)}
    return make_daily_df(
        spark, views | {"brief": [5, 5], "silent": [0, 0, 0], "gap": [9, None, 6]}
    )


@pytest.fixture(scope="module")
def data(daily):
    return TrainingSet.from_daily(daily)


@pytest.fixture(scope="module")
def folded(data):
    return data.folded(k=3)


@pytest.fixture(scope="module")
def many_rows(spark):
    """Build enough rows for several partitions, with far more distinct values than tree bins."""
    columns = "id AS a", "sin(id) AS b", "int(id % 2) AS fold"
    return stored(
        spark.range(40_000).selectExpr(*columns, "int(sin(id) > cos(id * id)) AS churn")
    )


@pytest.fixture(scope="module")
def model(data):
    return data.fit(SMALL_PARAMS)


def collect_score_label_pairs(scored_df):
    return rows(scored_df, "risk_score", "churn")


def test_rejects_features_that_leak_future_data():
    with pytest.raises(ValueError, match="views_plus_1"):
        BoostingParams(features=(*FEATURES, "views_plus_1"))


def test_calendar_features_from_string_column(spark):
    date_strings_df = table(spark, [("2025-01-04",), ("soon",)], "on string")
    assert rows(add_calendar_features(date_strings_df, ["on"])) == [
        ("2025-01-04", 2025, 1, 4, 5, 1, 1),
        ("soon", None, None, None, None, None, 0),
    ]


def test_training_is_independent_of_input_partitioning(model, data):
    refitted = train_gbt(data.matrix.repartition(5), SMALL_PARAMS)
    assert rows(refitted.score(data.matrix)) == rows(model.booster.score(data.matrix))


def test_estimator_receives_all_rows_unchanged(many_rows, monkeypatch):
    captured_rows = []
    original_fit = GBTClassifier.fit

    def spy_fit(estimator, train_df):
        captured_rows.extend(
            rows(train_df, vector_to_array(train_df["_features"]), "churn", "_weight")
        )
        return original_fit(estimator, train_df)

    monkeypatch.setattr(GBTClassifier, "fit", spy_fit)
    train_gbt(many_rows, TWO_FEATURE_PARAMS, churn_weight=3)
    assert captured_rows == [
        ([a, b], churn, 1 + 2 * churn) for a, b, _, churn in rows(many_rows)
    ]


def test_training_is_independent_of_parallelism(many_rows, monkeypatch):
    def train_and_score(parallelism):
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        return rows(train_gbt(many_rows, TWO_FEATURE_PARAMS).score(many_rows))

    assert_same_rows(train_and_score(1), train_and_score(64))


def test_higher_churn_weight_increases_mean_risk_score(data):
    low_weight_df, high_weight_df = (
        train_gbt(data.matrix, SMALL_PARAMS, weight).score(data.matrix)
        for weight in (1, 20)
    )
    assert fmean(risk for risk, _ in collect_score_label_pairs(low_weight_df)) < fmean(
        risk for risk, _ in collect_score_label_pairs(high_weight_df)
    )


@pytest.mark.parametrize("churn", [0, 1])
def test_single_class_training_produces_probabilities(data, churn):
    booster = train_gbt(
        data.matrix.filter(f"churn = {churn}"), replace(SMALL_PARAMS, rounds=2)
    )
    assert {
        round(risk) for risk, _ in collect_score_label_pairs(booster.score(data.matrix))
    } == {churn}


def test_rejects_empty_training_data(data):
    with pytest.raises(ValueError, match="no labelled rows"):
        train_gbt(data.matrix.limit(0), SMALL_PARAMS)


def test_permutation_importance_matches_brute_force(model, data):
    booster = model.booster
    importance_df = permutation.permutation_importance(booster, data.matrix)
    rows_by_feature = {row.feature: row for row in importance_df.collect()}
    permuted_df = permutation.with_permuted_values(data.matrix, FEATURES)
    baseline_ap = brute_force_average_precision(
        collect_score_label_pairs(booster.score(data.matrix))
    )
    for feature in ("domain_id", "count_views", "event_date_year"):
        permuted_ap = brute_force_average_precision(
            collect_score_label_pairs(
                booster.score(
                    permuted_df.withColumn(feature, permuted_df.donor[feature])
                )
            )
        )
        assert rows_by_feature[feature][2:] == pytest.approx(
            (baseline_ap, permuted_ap, baseline_ap - permuted_ap)
        )
    assert tuple(rows_by_feature) == FEATURES
    assert rows_by_feature["event_date_year"].importance == 0
    assert max(row.importance for row in rows_by_feature.values()) > 0.02


def test_score_current_uses_latest_saved_model(spark, model, daily, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.load()
    truncated_model = replace(model, booster=replace(model.booster, rounds=3))
    store.save(model)
    store.save(truncated_model)
    risk_df = score_current(
        daily.union(make_daily_df(spark, {"unseen": [1, 2, 3]})), store
    )
    scores = rows(risk_df, "domain_code", "risk_score")
    assert scores == rows(
        truncated_model.score_latest(daily), "domain_code", "risk_score"
    )
    assert [(code,) for code, _ in scores] == rows(model.dictionary, "domain_code")
    assert rows(risk_df.filter("domain_code = 'gap'"))[0][1:4] == (day(3), 6, 4.5)


def test_reloaded_cell_boosting_model_matches_mllib_scores(
    spark, data, daily, tmp_path, monkeypatch
):
    params = replace(SMALL_PARAMS, rounds=2)
    store = ModelStore(spark, str(tmp_path))
    expected = rows(data.fit(params).score_latest(daily))
    force_cell_boosting(monkeypatch)
    store.save(data.fit(params))
    assert_same_rows(rows(store.load().score_latest(daily)), expected)


def test_custom_churn_rule_determines_features(daily):
    model = TrainingSet.from_daily(daily, ChurnRule(5, 14)).fit(
        replace(SMALL_PARAMS, rounds=1)
    )
    assert "avg_views_past_5d" in model.booster.features
    assert model.score_latest(daily).count() == model.dictionary.count()
