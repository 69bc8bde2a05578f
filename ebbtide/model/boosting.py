"""Training and scoring for gradient-boosted trees."""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched, chain
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.concurrency import run_concurrently
from ebbtide.model import cell_boosting, leaf_masks
from ebbtide.model.sampling import compute_bin_cuts
from ebbtide.model.trees import Tree, read_trees, write_ensemble
from ebbtide.operators.features import get_feature_names
from ebbtide.operators.labels import looks_ahead
from ebbtide.operators.splits import DEFAULT_SEED, class_balance
from ebbtide.sources.scratch import ensure_checkpoint_dir

# Pickle by value so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(leaf_masks)

# Each tree level scans the data once. Scheduling a task costs about as much as this many rows.
TASK_OVERHEAD_ROWS = 2_000
MAX_ROWS_PER_TASK = 1_000_000
MAX_TASKS_FOR_FEW_ROWS = 6
# Below this size rows rarely share a cell, so aggregating them saves little training time.
MIN_ROWS_FOR_CELLS = 500_000


@dataclass(frozen=True)
class BoostingParams:
    """Input features and hyperparameters. Features are sampled per node and rows per tree."""

    learning_rate: float = 0.1
    max_depth: int = 4
    rounds: int = 100
    min_rows_per_leaf: int = 20
    row_fraction: float = 0.8
    feature_fraction: float = 0.8
    max_bins: int = 64
    seed: int = DEFAULT_SEED
    features: tuple[str, ...] = get_feature_names()

    def __post_init__(self) -> None:
        if leaky_features := [
            name for name in self.features if looks_ahead(name) or name == "churn"
        ]:
            raise ValueError(f"these columns give the label away: {leaky_features}")


DEFAULT_PARAMS = BoostingParams()


@dataclass(frozen=True)
class Booster:
    """A fitted tree ensemble that uses only its first ``rounds`` trees."""

    ensemble: GBTClassificationModel
    features: tuple[str, ...]
    rounds: int

    @cached_property
    def trees(self) -> list[Tree]:
        """The first ``rounds`` trees of the ensemble."""
        return read_trees(SparkSession.active(), self.ensemble)[: self.rounds]

    def thresholds(self, feature: str) -> list[float]:
        """Return a feature's sorted split thresholds across all trees, empty if it is unused."""
        feature_index = self.features.index(feature)
        return sorted(
            set().union(*(tree.thresholds(feature_index) for tree in self.trees))
        )

    def score(self, rows: DataFrame) -> DataFrame:
        """Add the churn probability as a ``risk_score`` column, computed in Arrow batches."""
        masks = leaf_masks.RoundMasks(
            self.trees, list(map(self.thresholds, self.features))
        )

        @F.arrow_udf("double")
        def log_odds(*features: pa.Array) -> pa.Array:
            columns = [feature.to_numpy(zero_copy_only=False) for feature in features]
            if np.isnan(columns).any():
                raise ValueError("cannot score a row with a null or NaN feature")
            return pa.array(masks.log_odds(columns))

        logit = log_odds(*(F.col(name).cast("double") for name in self.features))
        return rows.select(*rows.columns, (1 / (1 + F.exp(-logit))).alias("risk_score"))


@dataclass(frozen=True)
class TrainingExamples:
    """The unmodified features and ``churn`` label of every labelled row, reusable across fits."""

    rows: DataFrame
    features: tuple[str, ...]
    balancing_weight: float
    pos: int
    neg: int

    def fit(self, params: BoostingParams, churn_weight: float | None = None) -> Booster:
        """Fit a binary gradient-boosted tree classifier; see :func:`train_gbt`."""
        return self.fit_all([params], churn_weight)[params]

    def fit_all(
        self,
        param_grid: Sequence[BoostingParams],
        churn_weight: float | None = None,
        workers: int = 1,
    ) -> dict[BoostingParams, Booster]:
        """Fit every parameter set, ``workers`` at a time. Compatible sets share their cells."""
        if any(params.features != self.features for params in param_grid):
            raise ValueError(f"these examples hold the features {self.features}")
        weight = self._weight(churn_weight)
        params_by_settings = defaultdict(list)
        boosters = {}
        for params in dict.fromkeys(param_grid):
            params_by_settings[cell_boosting.cell_settings(params)].append(params)
        fit_batch = (
            self._fit_cells
            if self.pos + self.neg >= MIN_ROWS_FOR_CELLS
            else self._fit_rows
        )
        for batch in chain.from_iterable(
            batched(group, workers) for group in params_by_settings.values()
        ):
            boosters.update(zip(batch, fit_batch(batch, weight), strict=True))
        return boosters

    def _weight(self, churn_weight: float | None) -> float:
        weight = self.balancing_weight if churn_weight is None else churn_weight
        if not 0 <= weight < math.inf:
            raise ValueError(
                f"the churn weight must be finite and not negative, but is {weight}"
            )
        # If every row is a churn row, the balancing weight is 0 and would leave nothing to fit.
        return weight or 1.0

    def _fit_rows(
        self, param_grid: Sequence[BoostingParams], weight: float
    ) -> list[Booster]:
        class_weight = (
            F.when(F.col("churn") == 1, weight).otherwise(1.0).alias("_weight")
        )
        train_df = _assemble_features(self.rows, self.features).select(
            "_features", "churn", class_weight
        )
        # Checkpointing limits recomputation after an executor failure to at most ten trees.
        ensure_checkpoint_dir(self.rows.sparkSession)
        fit_jobs = [
            partial(_build_estimator(params).fit, train_df) for params in param_grid
        ]
        ensembles = (
            run_concurrently(self.rows.sparkSession, fit_jobs)
            if len(fit_jobs) > 1
            else [fit_jobs[0]()]
        )
        return [
            Booster(ensemble, self.features, ensemble.getNumTrees)
            for ensemble in ensembles
        ]

    def _fit_cells(
        self, param_grid: Sequence[BoostingParams], weight: float
    ) -> list[Booster]:
        spark = self.rows.sparkSession
        shared_params = param_grid[0]
        for params in param_grid:
            # copy() transfers the parameters to MLlib, which rejects out-of-range values.
            _build_estimator(params).copy()
        bin_cuts = compute_bin_cuts(
            self.rows,
            self.pos,
            self.neg,
            weight,
            shared_params.max_bins,
            shared_params.seed,
        )
        forests = cell_boosting.boost(
            self.rows, self.pos + self.neg, bin_cuts, param_grid, weight
        )

        def build_booster(
            params: BoostingParams, forest: Sequence[list[dict]]
        ) -> Booster:
            weights = cell_boosting.tree_weights(params)
            ensemble = write_ensemble(
                spark, _build_estimator(params), forest, weights, len(bin_cuts)
            )
            return Booster(ensemble, self.features, len(forest))

        return list(map(build_booster, param_grid, forests))

    @contextmanager
    def cached(self) -> Iterator[Self]:
        """Persist the rows to executor disk, since each fit starts by scanning them repeatedly.

        After that a fit reads only its own binned copy, so memory is left free for that copy.
        """
        try:
            self.rows.persist(StorageLevel.DISK_ONLY).count()
            yield self
        finally:
            self.rows.unpersist()


def prepare_examples(
    labelled_df: DataFrame, features: Sequence[str]
) -> TrainingExamples:
    """Count the classes, then repartition and sort the rows deterministically.

    The input is read twice, so pass a materialized table.

    MLlib samples rows by their position within a partition, so partitioning and order must depend
    only on the data, never on the core count or on other fits. The same seed then gives the same
    model on any cluster, and a lost partition is recomputed identically.
    """
    balance = class_balance(labelled_df).first()
    row_count = balance.pos + balance.neg
    if row_count == 0:
        raise ValueError("there are no labelled rows to train on")
    sorted_df = (
        labelled_df.select(*features, "churn")
        .repartition(_choose_task_count(row_count), *features)
        .sortWithinPartitions(*features, "churn")
    )
    return TrainingExamples(
        sorted_df, tuple(features), balance.scale_pos_weight, balance.pos, balance.neg
    )


def train_gbt(
    labelled_df: DataFrame,
    params: BoostingParams = DEFAULT_PARAMS,
    churn_weight: float | None = None,
) -> Booster:
    """Train a binary gradient-boosted tree classifier for ``churn`` on all rows.

    Churn rows are weighted by ``churn_weight``, which defaults to the class-balancing weight. All
    other rows have weight 1.

    Small tables use MLlib directly. Large ones use ``cell_boosting`` to fit the same trees faster.
    """
    with prepare_examples(labelled_df, params.features).cached() as examples:
        return examples.fit(params, churn_weight)


def _build_estimator(params: BoostingParams) -> GBTClassifier:
    return GBTClassifier(
        featuresCol="_features",
        labelCol="churn",
        weightCol="_weight",
        stepSize=params.learning_rate,
        maxDepth=params.max_depth,
        maxIter=params.rounds,
        minInstancesPerNode=params.min_rows_per_leaf,
        subsamplingRate=params.row_fraction,
        featureSubsetStrategy=str(float(params.feature_fraction)),
        maxBins=params.max_bins,
        seed=params.seed,
    )


def _assemble_features(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="_features").transform(
        rows
    )


def _choose_task_count(rows: int) -> int:
    """Choose a task count per pass. Beyond the square root, scheduling outweighs the speedup."""
    preferred_tasks = min(
        math.isqrt(rows // TASK_OVERHEAD_ROWS), MAX_TASKS_FOR_FEW_ROWS
    )
    return max(preferred_tasks, math.ceil(rows / MAX_ROWS_PER_TASK))
