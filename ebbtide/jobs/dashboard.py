"""Build the tables for the churn dashboard."""

from pyspark.sql import DataFrame

from ebbtide.concurrency import run_concurrently
from ebbtide.jobs import gold
from ebbtide.jobs.modelling import ModelStore, TrainingSet, train_and_publish
from ebbtide.model.boosting import DEFAULT_PARAMS, BoostingParams
from ebbtide.operators import retention
from ebbtide.operators.features import drop_future_columns
from ebbtide.operators.labels import build_feature_table
from ebbtide.operators.predictions import DEFAULT_THRESHOLD
from ebbtide.sources.scratch import stored
from ebbtide.sources.tables import materialize, materialize_all


def write_dashboard(retention_table: DataFrame, root: str) -> dict[str, DataFrame]:
    """Overwrite one table per dashboard panel under ``root`` and return them keyed by name."""
    return materialize_all(
        root,
        churn_rate=retention.churn_rate(retention_table),
        churn_funnel=retention.churn_funnel(retention_table),
        survival_curve=retention.compute_survival_curve(retention_table),
        cohort_matrix=retention.cohort_matrix(retention_table),
    )


def refresh_dashboard(
    daily: DataFrame,
    root: str,
    params: BoostingParams = DEFAULT_PARAMS,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Rebuild the dashboard tables and model outputs, labelling and training only once.

    Returns the materialized overview, which has one row per labelled domain.
    """
    spark = daily.sparkSession
    labelled = stored(drop_future_columns(build_feature_table(daily)))
    label_jobs = [
        lambda: write_dashboard(gold.write_retention(labelled, root), root),
        lambda: TrainingSet.from_features(labelled),
    ]
    _, training_set = run_concurrently(spark, label_jobs)
    store = ModelStore(spark, f"{root}/model", threshold)
    predictions = train_and_publish(training_set, store, params)
    overview = retention.build_key_overview(
        predictions.withColumnRenamed("domain_code_original", "domain_code"),
        latest=("count_views", "risk_score", "predicted_churn"),
    )
    prediction_jobs = [
        lambda: store.assess(predictions),
        lambda: materialize(overview, f"{root}/overview"),
    ]
    _, materialized_overview = run_concurrently(spark, prediction_jobs)
    return materialized_overview
