"""End-to-end pipeline from raw text files to a published table of churn risk scores."""

from pyspark.sql import DataFrame

from ebbtide.jobs import gold
from ebbtide.jobs.lakehouse import Lakehouse
from ebbtide.jobs.modelling import ModelStore, TrainingSet, train_and_publish
from ebbtide.model.boosting import DEFAULT_PARAMS, BoostingParams
from ebbtide.operators.predictions import DEFAULT_THRESHOLD


def get_model_store(
    lakehouse: Lakehouse, threshold: float = DEFAULT_THRESHOLD
) -> ModelStore:
    """Return the store for the lakehouse's models and predictions."""
    return ModelStore(lakehouse.spark, f"{lakehouse.root}/model", threshold)


def load_training_set(lakehouse: Lakehouse) -> TrainingSet:
    """Build a training set from the lakehouse's gold feature table."""
    return TrainingSet.from_features(
        lakehouse.read_gold(gold.FEATURES), lakehouse.churn_rule
    )


def run_churn_pipeline(
    lakehouse: Lakehouse, landing_dir: str, params: BoostingParams = DEFAULT_PARAMS
) -> DataFrame:
    """Update all tables, train with the given hyperparameters, and return the predictions."""
    lakehouse.update(landing_dir)
    return train_and_publish(
        load_training_set(lakehouse), get_model_store(lakehouse), params
    )
