"""Queries that tune, fit, apply and explain the churn model on the daily history."""

from pyspark.sql import DataFrame, SparkSession

from ebbtide.jobs import forecasting
from ebbtide.jobs.dashboard import refresh_dashboard
from ebbtide.jobs.modelling import (
    ModelStore,
    TrainingSet,
    run_training_pipeline,
    score_current,
)
from ebbtide.model import explain, permutation, tuning
from ebbtide.model.boosting import DEFAULT_PARAMS, BoostingParams, train_gbt
from ebbtide.model.early_stopping import train_early_stopping
from ebbtide.operators import splits
from ebbtide.operators.metrics import compute_ranking_metrics
from ebbtide.operators.predictions import DEFAULT_THRESHOLD, apply_threshold
from ebbtide.operators.series import (
    VIEWS_SERIES,
    aggregate_daily,
    get_latest_rows,
    get_recent_rows,
)
from ebbtide.plans.inputs import read_clean_hourly, daily_counts, resolve_output_root
from ebbtide.sources.scratch import stored
from ebbtide.sources.tables import create_small_df


def _load_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    return TrainingSet.from_daily(daily_counts(spark, data_dir))


def churn_model_run(
    spark: SparkSession,
    data_dir: str,
    params: BoostingParams = DEFAULT_PARAMS,
    root: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Tune, train, evaluate and explain the model, and return its published predictions."""
    store = ModelStore(spark, resolve_output_root(spark, root), threshold)
    return run_training_pipeline(
        _load_training_set(spark, data_dir), store, tuning.standard_grid(params)
    )


def tuned_model_explanation(
    spark: SparkSession,
    data_dir: str,
    params: BoostingParams = DEFAULT_PARAMS,
    root: str | None = None,
) -> DataFrame:
    """Tune, fit and publish the model, and return the feature contributions for each scored day."""
    store = ModelStore(spark, resolve_output_root(spark, root))
    churn_model_run(spark, data_dir, params, store.root)
    return store.explanation()


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    params: BoostingParams = DEFAULT_PARAMS,
    root: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Rebuild all churn dashboard tables and return the domain overview."""
    daily_df = daily_counts(spark, data_dir)
    return refresh_dashboard(
        daily_df, resolve_output_root(spark, root), params, threshold
    )


def next_month_forecast(
    spark: SparkSession,
    data_dir: str,
    params: BoostingParams = DEFAULT_PARAMS,
    root: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Forecast 30-day churn for active domains and evaluate it against the hourly data."""
    store = ModelStore(spark, resolve_output_root(spark, root), threshold)
    forecast = forecasting.publish_forecast(
        daily_counts(spark, data_dir), store, params
    )
    return forecasting.evaluate_forecast(
        forecast, aggregate_daily(read_clean_hourly(spark, data_dir)), store
    )


def grid_search_ap(
    spark: SparkSession, data_dir: str, params: BoostingParams = DEFAULT_PARAMS
) -> DataFrame:
    """Cross-validate a grid with class weights and early stopping; select by average precision."""
    folds_df = _load_training_set(spark, data_dir).folded()
    return tuning.grid_search_ap(folds_df, tuning.standard_grid(params)).scores.drop(
        "rounds"
    )


def grid_search_auc(
    spark: SparkSession, data_dir: str, params: BoostingParams = DEFAULT_PARAMS
) -> DataFrame:
    """Cross-validate a grid without class weights; select by ROC-AUC."""
    folds_df = _load_training_set(spark, data_dir).folded()
    search_result = tuning.grid_search_auc(folds_df, tuning.standard_grid(params))
    return search_result.scores.drop("rounds", "average_precision", "mean_ap")


def early_stopping_rounds(
    spark: SparkSession, data_dir: str, params: BoostingParams = DEFAULT_PARAMS
) -> DataFrame:
    """Return the validation AUC for each round until early stopping, flagging the best round."""
    train_df, validation_df = tuning.hold_out(
        _load_training_set(spark, data_dir).folded(), fold=0
    )
    fit = train_early_stopping(train_df, validation_df, params)
    rows = [
        {
            "round_no": score.round_no,
            "validation_auc": score.roc_auc,
            "is_best": score == fit.best,
        }
        for score in fit.curve
    ]
    return create_small_df(
        spark, rows, "round_no int, validation_auc double, is_best boolean"
    )


def final_model_scores(
    spark: SparkSession, data_dir: str, params: BoostingParams = DEFAULT_PARAMS
) -> DataFrame:
    """Fit the class-weighted model on all labelled days and return in-sample scores."""
    training_set = _load_training_set(spark, data_dir)
    scored_df = training_set.fit(params).booster.score(training_set.matrix)
    return scored_df.select(*VIEWS_SERIES.identity, "churn", "risk_score")


def out_of_fold_scores(
    spark: SparkSession, data_dir: str, params: BoostingParams = DEFAULT_PARAMS
) -> DataFrame:
    """Score each labelled day with a model trained on the other folds."""
    scored_df = tuning.out_of_fold_scores(
        _load_training_set(spark, data_dir).folded(), params
    )
    return scored_df.select(*VIEWS_SERIES.identity, "churn", "fold", "risk_score")


def holdout_scores(
    spark: SparkSession,
    data_dir: str,
    params: BoostingParams = DEFAULT_PARAMS,
    root: str | None = None,
) -> DataFrame:
    """Score the last four weeks with a model trained on earlier data, and save holdout metrics."""
    cutoff = splits.get_cutoff_date(daily_counts(spark, data_dir))
    split_df = splits.split_by_time(_load_training_set(spark, data_dir).matrix, cutoff)
    booster = train_gbt(split_df.filter(split_df.split == "train"), params)
    scored_df = apply_threshold(
        booster.score(split_df.filter(split_df.split == "test"))
    )
    result_df = stored(
        scored_df.select(
            *VIEWS_SERIES.identity, "churn", "risk_score", "predicted_churn"
        )
    )
    ModelStore(spark, resolve_output_root(spark, root)).summarize(
        "holdout", compute_ranking_metrics(result_df)
    )
    return result_df


def current_risk_scores(
    spark: SparkSession,
    data_dir: str,
    params: BoostingParams = DEFAULT_PARAMS,
    root: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Fit and save the model, then score each domain's latest day with the saved model."""
    store = ModelStore(spark, resolve_output_root(spark, root), threshold)
    store.save(_load_training_set(spark, data_dir).fit(params))
    return score_current(daily_counts(spark, data_dir), store)


def shapley_values(
    spark: SparkSession, data_dir: str, params: BoostingParams = DEFAULT_PARAMS
) -> DataFrame:
    """Compute the SHAP values of the ten features for each labelled day."""
    training_set = _load_training_set(spark, data_dir)
    booster = training_set.fit(params).booster
    return explain.shap_values(booster, booster.score(training_set.matrix)).drop(
        *booster.features
    )


def shapley_importance(
    spark: SparkSession, data_dir: str, params: BoostingParams = DEFAULT_PARAMS
) -> DataFrame:
    """Rank features by mean absolute SHAP value over all labelled days."""
    training_set = _load_training_set(spark, data_dir)
    booster = training_set.fit(params).booster
    cells_df = explain.shap_cells(booster, training_set.matrix)
    return explain.shap_importance(cells_df, booster.features, counted_in="rows")


def shapley_summary(
    spark: SparkSession, data_dir: str, params: BoostingParams = DEFAULT_PARAMS
) -> DataFrame:
    """Summarize SHAP values to show which values of each feature raise or lower the risk score."""
    training_set = _load_training_set(spark, data_dir)
    booster = training_set.fit(params).booster
    return explain.shap_summary(
        booster, explain.shap_values(booster, training_set.matrix)
    )


def risk_reasons(
    spark: SparkSession, data_dir: str, params: BoostingParams = DEFAULT_PARAMS
) -> DataFrame:
    """Return the top three risk-increasing features for each domain's latest labelled day."""
    training_set = _load_training_set(spark, data_dir)
    booster = training_set.fit(params).booster
    latest_df = get_latest_rows(get_recent_rows(training_set.matrix, 1))
    shap_df = explain.shap_values(booster, booster.score(latest_df))
    return explain.top_reasons(shap_df, booster.features).select(
        "domain_code",
        "reason_rank",
        "event_date",
        "risk_score",
        "feature",
        "feature_value",
        "contribution",
    )


def permutation_importance(
    spark: SparkSession, data_dir: str, params: BoostingParams = DEFAULT_PARAMS
) -> DataFrame:
    """Rank features by the drop in average precision when each is permuted."""
    training_set = _load_training_set(spark, data_dir)
    return permutation.permutation_importance(
        training_set.fit(params).booster, training_set.matrix
    )
