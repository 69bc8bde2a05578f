"""Train the churn model on a feature table and score data with the saved model."""

import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.model import explain, tuning
from ebbtide.model.boosting import DEFAULT_PARAMS, Booster, BoostingParams, train_gbt
from ebbtide.model.churn_model import ChurnModel
from ebbtide.operators import binned_metrics, classification, metrics, splits
from ebbtide.operators.encoding import domain_dictionary
from ebbtide.operators.features import get_feature_names, build_model_input
from ebbtide.operators.labels import (
    DEFAULT_RULE,
    ChurnRule,
    build_feature_table,
    get_labelled_keys,
)
from ebbtide.operators.predictions import (
    DEFAULT_THRESHOLD,
    apply_threshold,
    prediction_table,
)
from ebbtide.operators.quality import key_uniqueness
from ebbtide.operators.series import VIEWS_SERIES
from ebbtide.sources import files
from ebbtide.sources.scratch import stored
from ebbtide.sources.tables import (
    materialize,
    materialize_all,
    publish_table,
    scan_table,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingSet:
    """A feature ``matrix`` with its domain id ``dictionary`` and labelling ``rule``."""

    matrix: DataFrame
    dictionary: DataFrame
    rule: ChurnRule = DEFAULT_RULE

    @classmethod
    def from_features(cls, features: DataFrame, rule: ChurnRule = DEFAULT_RULE) -> Self:
        """Build a training set from a materialized feature table labelled with ``rule``."""
        dictionary = stored(domain_dictionary(features))
        return cls(
            stored(build_model_input(features, dictionary, rule)), dictionary, rule
        )

    @classmethod
    def from_daily(cls, daily: DataFrame, rule: ChurnRule = DEFAULT_RULE) -> Self:
        """Label a daily table and build a training set from it."""
        dictionary = stored(domain_dictionary(get_labelled_keys(daily)))
        return cls(
            stored(
                build_model_input(build_feature_table(daily, rule), dictionary, rule)
            ),
            dictionary,
            rule,
        )

    def folded(self, k: int = splits.DEFAULT_FOLDS) -> DataFrame:
        """Return the matrix with stratified folds, materialized so all fits use the same splits."""
        return stored(splits.assign_stratified_folds(self.matrix, k))

    def adapt(self, params: BoostingParams) -> BoostingParams:
        """Replace default feature names in ``params`` with those for this set's churn rule."""
        if params.features != DEFAULT_PARAMS.features:
            return params
        return replace(params, features=get_feature_names(self.rule))

    def fit(self, params: BoostingParams = DEFAULT_PARAMS) -> ChurnModel:
        """Fit the class-weighted model on all rows."""
        return ChurnModel(
            train_gbt(self.matrix, self.adapt(params)), self.dictionary, self.rule
        )


@dataclass(frozen=True)
class ModelStore:
    """Storage for model versions, reports and published predictions under ``root``.

    Published scores at or above ``threshold`` are classified as churn.
    """

    spark: SparkSession
    root: str
    threshold: float = DEFAULT_THRESHOLD

    def save(self, model: ChurnModel) -> None:
        """Save a model as the latest version, retaining earlier versions."""
        version = f"{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S%f}"
        staging_path = f"{self.root}/versions/draft-{version}"
        model.save(staging_path)
        files.rename(self.spark, staging_path, f"{self.root}/versions/model-{version}")

    def load(self) -> ChurnModel:
        """Load the latest fully written model version."""
        versions = files.list_matching_names(
            self.spark, f"{self.root}/versions", "model-*"
        )
        if not versions:
            raise FileNotFoundError(f"no model has been saved below {self.root}")
        return ChurnModel.load(self.spark, f"{self.root}/versions/{versions[-1]}")

    def report(self, **reports: DataFrame) -> dict[str, DataFrame]:
        """Overwrite the given report tables and return them keyed by name."""
        return materialize_all(f"{self.root}/reports", **reports)

    def summarize(self, name: str, summary: DataFrame) -> DataFrame:
        """Overwrite, log and return a single-row report."""
        report = self.report(**{name: summary})[name]
        log.info("%s: %s", name, report.first().asDict())
        return report

    def assess(self, scored: DataFrame) -> None:
        """Report ROC-AUC, average precision and the confusion matrix at the store's threshold."""
        self.summarize("ranking", metrics.compute_ranking_metrics(scored))
        self.report(
            confusion_matrix=classification.confusion_matrix(scored, self.threshold)
        )

    def explain(
        self, booster: Booster, matrix: DataFrame, params: BoostingParams
    ) -> None:
        """Compute per-row SHAP values once, and write the value, importance and summary reports."""
        shap_df = stored(explain.shap_values(booster, booster.score(matrix)))
        contributions = explain.contributions(shap_df, booster.features).select(
            *(
                *VIEWS_SERIES.identity,
                "feature",
                "churn",
                "feature_value",
                "contribution",
            ),
            *("base_value", "risk_score"),
            F.lit(params.learning_rate).alias("learning_rate"),
            F.lit(params.max_depth).alias("max_depth"),
        )
        self.report(
            shapley_values=contributions,
            shapley_importance=explain.shap_importance(shap_df, booster.features),
            shapley_summary=explain.shap_summary(booster, shap_df),
        )

    def explanation(self) -> DataFrame:
        """Read the saved SHAP contribution of each feature to each daily score."""
        return scan_table(self.spark, f"{self.root}/reports/shapley_values")

    def publish(self, model: ChurnModel, matrix: DataFrame) -> DataFrame:
        """Score ``matrix`` and overwrite the prediction table's rows with the results."""
        scored = model.booster.score(matrix)
        predictions = prediction_table(scored, model.dictionary, self.threshold)
        return publish_table(predictions, f"{self.root}/predictions")


def train_and_publish(
    training_set: TrainingSet,
    store: ModelStore,
    params: BoostingParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Train with the given hyperparameters, save the model, and return published predictions."""
    model = training_set.fit(params)
    store.save(model)
    return store.publish(model, training_set.matrix)


def run_training_pipeline(
    training_set: TrainingSet,
    store: ModelStore,
    param_grid: Sequence[BoostingParams] = tuning.DEFAULT_GRID,
    k: int = splits.DEFAULT_FOLDS,
) -> DataFrame:
    """Profile the data, then tune, train, evaluate and explain; return the published predictions.

    Evaluation metrics are computed on the training data, so they are optimistic. See the
    cross-validation report for held-out metrics.
    """
    store.summarize(
        "key_uniqueness", key_uniqueness(training_set.matrix, VIEWS_SERIES.identity)
    )
    store.summarize("class_balance", splits.class_balance(training_set.matrix))
    search = tuning.grid_search_ap(
        training_set.folded(k), [training_set.adapt(params) for params in param_grid], k
    )
    store.report(cross_validation=search.scores)

    model = training_set.fit(search.best)
    store.save(model)
    predictions = store.publish(model, training_set.matrix)
    _evaluate(store, metrics.filter_valid_scores(predictions))
    store.explain(model.booster, training_set.matrix, search.best)
    return predictions


def score_current(daily: DataFrame, store: ModelStore) -> DataFrame:
    """Score each known domain's most recent day with the latest model and write the scores."""
    model = store.load()
    scores = apply_threshold(model.score_latest(daily), store.threshold).select(
        *VIEWS_SERIES.columns,
        model.rule.baseline_column,
        "risk_score",
        "predicted_churn",
    )
    return materialize(scores, f"{store.root}/current_risk")


def _evaluate(store: ModelStore, scored: DataFrame) -> None:
    evaluation = store.summarize("evaluation", metrics.build_evaluation_report(scored))
    store.report(
        confusion_matrix=classification.confusion_cells(evaluation),
        classification=classification.class_measures(evaluation),
        score_histogram=binned_metrics.score_histogram(scored),
        roc_curve=metrics.roc_curve(scored),
        pr_curve=metrics.pr_curve(scored),
    )
