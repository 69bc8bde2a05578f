"""Array representation of fitted trees. Its size depends on rounds and depth, not on the data."""

import json
import math
import time
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ebbtide.sources.scratch import new_scratch_path, scratch_scope

# MLlib's probability is the logistic function of twice the weighted sum of leaf predictions.
LOG_ODDS_PER_MARGIN = 2.0

_Node = Mapping[str, Any]
_NODES_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, impurity double, "
    "impurityStats array<double>, rawCount long, gain double, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)


class Tree(NamedTuple):
    """A flattened tree with one row per leaf, ordered left to right.

    The path to a leaf has one condition per feature it splits on: ``lower < x <= upper``.
    ``share`` is the fraction of training weight that follows the path at that feature's splits.
    Shorter paths are padded with always-true conditions.
    """

    log_odds: np.ndarray
    feature: np.ndarray
    lower: np.ndarray
    upper: np.ndarray
    share: np.ndarray

    @property
    def expected_log_odds(self) -> float:
        """The tree's expected output when no feature values are known."""
        return float(self.log_odds @ self.share.prod(axis=1))

    def thresholds(self, feature_idx: int) -> set[float]:
        """Return the tree's split thresholds for the given feature."""
        return set(
            self.upper[(self.feature == feature_idx) & np.isfinite(self.upper)].tolist()
        )


class _Condition(NamedTuple):
    feature: int = 0
    lower: float = -math.inf
    upper: float = math.inf
    share: float = 1.0


def read_trees(spark: SparkSession, model: GBTClassificationModel) -> list[Tree]:
    """Read the nodes from a saved copy of the model, since PySpark does not expose them."""
    model_path = new_scratch_path(spark, "trees")
    model.save(model_path)
    raw_nodes_df = spark.read.parquet(f"{model_path}/data").select(
        "treeID", "nodeData.*"
    )
    nodes_df = raw_nodes_df.select(
        "treeID",
        "id",
        "prediction",
        "leftChild",
        "rightChild",
        F.col("split.featureIndex").alias("feature"),
        F.get("split.leftCategoriesOrThreshold", 0).alias("threshold"),
        F.get("impurityStats", 0).alias("weight"),
    )
    nodes_by_tree: dict[int, dict[int, _Node]] = defaultdict(dict)
    for node in nodes_df.toArrow().to_pylist():
        nodes_by_tree[node["treeID"]][node["id"]] = node
    return [
        build_tree(nodes_by_tree[tree_id], LOG_ODDS_PER_MARGIN * weight)
        for tree_id, weight in enumerate(model.treeWeights)
    ]


def write_ensemble(
    spark: SparkSession,
    estimator: GBTClassifier,
    trees: Sequence[Iterable[_Node]],
    weights: Sequence[float],
    feature_count: int,
) -> GBTClassificationModel:
    """Write nodes in MLlib's format and load the model, since PySpark cannot construct it directly."""

    def build_metadata(class_name: str, params: Mapping[str, Any], **sizes: int) -> str:
        header = {"timestamp": int(1000 * time.time()), "sparkVersion": spark.version}
        settings = {"uid": estimator.uid, "paramMap": params, "defaultParamMap": {}}
        return json.dumps(
            {
                "class": f"org.apache.spark.ml.{class_name}",
                **header,
                **settings,
                **sizes,
            }
        )

    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    sizes = {"numFeatures": feature_count, "numTrees": len(trees)}
    model_metadata = build_metadata(
        "classification.GBTClassificationModel", params, **sizes
    )
    tree_metadata = build_metadata("regression.DecisionTreeRegressionModel", {})
    tree_metadata_table = pa.Table.from_pylist(
        [
            {"treeID": tree_id, "metadata": tree_metadata, "weights": weight}
            for tree_id, weight in enumerate(weights)
        ]
    )
    nodes_table = pa.Table.from_pylist(
        [
            {"treeID": tree_id, "nodeData": node}
            for tree_id, tree in enumerate(trees)
            for node in tree
        ]
    )
    datasets = {
        "metadata": (pa.table({"value": [model_metadata]}), "value string", "text"),
        "treesMetadata": (
            tree_metadata_table,
            "treeID int, metadata string, weights double",
            "parquet",
        ),
        "data": (nodes_table, _NODES_SCHEMA, "parquet"),
    }
    with scratch_scope(spark):
        model_path = new_scratch_path(spark, "trees")
        for name, (table, schema, file_format) in datasets.items():
            spark.createDataFrame(table, schema).coalesce(1).write.save(
                f"{model_path}/{name}", file_format
            )
        return GBTClassificationModel.load(model_path)


def build_tree(nodes: Mapping[int, _Node], scale: float) -> Tree:
    """Flatten the tree rooted at node 0, multiplying its predictions by ``scale``."""
    predictions, paths = zip(*_iter_leaves(nodes, nodes[0], {}), strict=True)
    max_conditions = max(1, *map(len, paths))
    padded_paths = np.array(
        [[*path, *[_Condition()] * (max_conditions - len(path))] for path in paths]
    )
    feature, lower, upper, share = np.moveaxis(padded_paths, -1, 0)
    return Tree(scale * np.array(predictions), feature.astype(int), lower, upper, share)


def _iter_leaves(
    nodes: Mapping[int, _Node], node: _Node, path: Mapping[int, _Condition]
) -> Iterator[tuple[float, list[_Condition]]]:
    if node["leftChild"] < 0:
        yield node["prediction"], list(path.values())
        return
    feature = node["feature"]
    threshold = node["threshold"]
    path_condition = path.get(feature, _Condition(feature))
    branches = {
        "leftChild": path_condition._replace(
            upper=min(path_condition.upper, threshold)
        ),
        "rightChild": path_condition._replace(
            lower=max(path_condition.lower, threshold)
        ),
    }
    for side, condition in branches.items():
        child = nodes[node[side]]
        share = path_condition.share * child["weight"] / node["weight"]
        yield from _iter_leaves(
            nodes, child, {**path, feature: condition._replace(share=share)}
        )
