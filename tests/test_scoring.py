"""Tests that compare batch scoring with MLlib predictions, using synthetic data."""

import math
from itertools import product

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array

from ebbtide.model import leaf_masks
from ebbtide.model.boosting import BoostingParams, train_gbt
from ebbtide.model.trees import Tree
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
    return train_gbt(labelled, BoostingParams(rounds=4, max_depth=5, features=FEATURES))


def test_scores_match_mllib_on_both_sides_of_every_threshold(spark, booster):
    def get_boundary_values(thresholds):
        return [
            -1e9,
            *thresholds,
            *(math.nextafter(threshold, math.inf) for threshold in thresholds),
            1e9,
        ]

    points = product(
        *(get_boundary_values(booster.thresholds(name)) for name in FEATURES)
    )
    df = table(spark, list(points), "a double, b double")
    assembled_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="_features"
    ).transform(df)
    risk_col = vector_to_array("probability")[1]
    expected = rows(booster.ensemble.transform(assembled_df), *FEATURES, risk_col)
    actual = rows(booster.score(df))
    assert_same_rows(actual, expected)
    assert len({row[-1] for row in actual}) == len({row[-1] for row in expected})


@pytest.mark.parametrize("leaves", [1, 8, 9, 64, 65, 136])
def test_tree_has_masks_only_for_split_features(leaves):
    edges = np.r_[-np.inf, np.arange(leaves - 1), np.inf][:, None]
    values = np.arange(leaves) + 0.5
    ones = np.ones((leaves, 1), int)
    tree = Tree(values, ones, edges[:-1], edges[1:], ones)
    thresholds = [[3.0], edges[1:-1, 0]]
    assert {
        tuple(masks) for masks, _ in leaf_masks._iter_mask_words(tree, thresholds)
    } == {(1,)}
    actual = leaf_masks.RoundMasks([tree], thresholds).log_odds(
        [values, np.arange(leaves)]
    )
    assert actual.tolist() == values.tolist()


@pytest.mark.parametrize("missing", [None, math.nan])
def test_null_or_nan_feature_raises(spark, booster, missing):
    with pytest.raises(PythonException, match="null or NaN"):
        booster.score(table(spark, [(1.0, missing)], "a double, b double")).collect()


def test_empty_input_returns_no_scores(booster, labelled):
    assert rows(booster.score(labelled.filter("a < 0"))) == []
