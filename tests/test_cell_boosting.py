"""Tests that boosting on binned cell counts matches MLlib on the same synthetic data."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.errors import IllegalArgumentException

from ebbtide.model import cell_blocks, cell_boosting
from ebbtide.model.boosting import BoostingParams, train_gbt
from ebbtide.sources.scratch import stored
from tests.large_fits import force_cell_boosting
from tests.support import rows

PARAMS = BoostingParams(
    rounds=3, max_depth=3, feature_fraction=0.6, features=("a", "b", "c")
)


@pytest.fixture(scope="module")
def labelled(spark):
    """Build training data with noisy labels and uncorrelated features to avoid tied splits."""
    columns = "id AS a", "sin(id) AS b", "id % 7 AS c", "int(id % 2) AS fold"
    churn_expr = "int(sin(id) / 3 + id / 9e4 - id % 7 / 20 > cos(id * id)) AS churn"
    return stored(spark.range(24_000).selectExpr(*columns, churn_expr))


def assert_same_trees(actual, expected):
    for actual_tree, expected_tree in zip(actual.trees, expected.trees, strict=True):
        for actual_field, expected_field in zip(
            actual_tree, expected_tree, strict=True
        ):
            assert actual_field == pytest.approx(expected_field, abs=1e-10)


@pytest.mark.parametrize(
    ("changes", "churn_weight"),
    [
        ({"rounds": 10}, None),
        ({"max_depth": 5, "min_rows_per_leaf": 300, "seed": -5}, 3),
        ({"max_bins": 300, "row_fraction": 1.0, "feature_fraction": 1.0}, 1),
        ({"max_bins": 3}, None),
        ({"max_depth": 0}, 2),
    ],
)
def test_cell_boosting_matches_mllib_trees(
    labelled, monkeypatch, changes, churn_weight
):
    params = replace(PARAMS, **changes)
    expected = train_gbt(labelled, params, churn_weight)
    force_cell_boosting(monkeypatch)
    actual = train_gbt(labelled, params, churn_weight)
    assert_same_trees(actual, expected)
    importances = [
        booster.ensemble.featureImportances.toArray() for booster in (actual, expected)
    ]
    assert importances[0] == pytest.approx(importances[1])


def test_more_rows_increase_counts_but_not_number_of_cells(spark):
    params = replace(PARAMS, row_fraction=1.0)
    bin_edges = [np.array([0.5, 3.5])]
    for num_rows in (600, 60_000):
        train_df = spark.range(num_rows).selectExpr("id % 7 AS a", "id % 2 AS churn")
        binned = cell_boosting.train_boosted_trees(train_df, bin_edges, params)
        blocks = cell_boosting.count_cells(binned, num_rows, params.rounds).collect()
        sample_counts = np.hstack([counts for _, counts in blocks])
        assert sample_counts.shape == (params.rounds, 6)
        assert sample_counts.sum(axis=1).tolist() == [num_rows] * params.rounds


@pytest.mark.parametrize(
    "churn", ["churn", "int(c > 3 OR b > 0.9)"], ids=["noisy", "pure"]
)
def test_split_tie_breaking_matches_mllib_at_any_parallelism(
    labelled, monkeypatch, churn
):
    correlated_df = labelled.selectExpr(
        "-int(c / 2) AS a", "b", "c", f"{churn} AS churn"
    )
    params = replace(PARAMS, rounds=1, max_depth=5, feature_fraction=1.0)
    expected = train_gbt(correlated_df, params)
    force_cell_boosting(monkeypatch)
    for parallelism in (1, 64):
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        assert_same_trees(train_gbt(correlated_df, params), expected)


def test_strict_exp_matches_spark_exactly(spark):
    exp_df = spark.range(20_000).selectExpr(
        "9 * sin(id) AS power", "exp(9 * sin(id)) AS value"
    )
    exponents, expected = (column.to_numpy() for column in exp_df.toArrow().columns)
    assert (cell_blocks.strict_exp(exponents) == expected).all()


def test_feature_bundling_preserves_all_bins():
    features = np.random.default_rng(1).integers(
        0, [[64], [64], [2], [1], [1000]], (5, 5_000)
    )
    bundles = cell_blocks.bundle_features(features.astype(np.uint16))
    assert [members.shape[1] for _, members in bundles] == [1, 3, 1]
    assert (np.hstack([members[code] for code, members in bundles]) == features.T).all()


@pytest.mark.parametrize(
    ("columns", "message"),
    [
        (("nullif(a, 5) AS a", "churn"), "null, NaN or infinite"),
        (("a", "if(a = 5, NULL, churn) AS churn"), "neither 0 nor 1"),
    ],
)
def test_rejects_null_features_and_labels(labelled, monkeypatch, columns, message):
    force_cell_boosting(monkeypatch)
    with pytest.raises(Exception, match=message):
        train_gbt(labelled.selectExpr("b", "c", *columns), PARAMS)


def test_rejects_out_of_range_params(labelled, monkeypatch):
    force_cell_boosting(monkeypatch)
    with pytest.raises(IllegalArgumentException, match="stepSize"):
        train_gbt(labelled, replace(PARAMS, learning_rate=2.0))
