"""Tests for scoring with permuted features, using synthetic data."""

import pytest

from ebbtide.model import permutation
from ebbtide.model.boosting import Booster, BoostingParams, train_gbt
from ebbtide.operators.series import SeriesColumns
from ebbtide.sources.scratch import stored
from tests.support import assert_same_rows, rows, table

FEATURES = ("a", "b")


@pytest.fixture(scope="module")
def labelled(spark):
    columns = (
        "id AS a",
        "sin(id) AS b",
        "int(sin(id) + id / 900 > cos(id * id)) AS churn",
    )
    return stored(spark.range(900).selectExpr(*columns))


@pytest.fixture(scope="module")
def booster(labelled):
    return train_gbt(labelled, BoostingParams(rounds=3, max_depth=5, features=FEATURES))


def test_variant_scores_match_model_at_split_thresholds(spark, booster):
    a_values, b_values = ([-1e9, *booster.thresholds(name), 1e9] for name in FEATURES)
    points = [(x, y) for x in a_values for y in b_values]
    permuted_values = [
        dict(zip(FEATURES, point, strict=True)) for point in reversed(points)
    ]
    data = [
        (index, *points[index], permuted_values[index]) for index in range(len(points))
    ]
    df = table(
        spark, data, "churn int, a double, b double, donor struct<a:double,b:double>"
    )
    variant_dfs = [df, *(df.withColumn(name, df.donor[name]) for name in FEATURES)]
    expected = [
        (variant, *row)
        for variant, variant_df in enumerate(variant_dfs, start=-1)
        for row in rows(booster.score(variant_df), "churn", "risk_score")
    ]
    assert_same_rows(rows(permutation.score_variants(booster, df, [0, 1])), expected)


def test_permutation_importance_does_not_rescore_per_feature(
    booster, labelled, monkeypatch
):
    monkeypatch.delattr(Booster, "score")
    importance_df = permutation.permutation_importance(
        booster, labelled, series=SeriesColumns(("a",), "b")
    )
    assert rows(importance_df.filter("importance > 0"), "feature", "rows_scored") == [
        ("a", 900),
        ("b", 900),
    ]
