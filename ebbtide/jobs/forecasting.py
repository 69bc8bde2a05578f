"""Forecast next month's churn and evaluate the forecast once actual outcomes are available."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.jobs.modelling import ModelStore, TrainingSet
from ebbtide.model.boosting import DEFAULT_PARAMS, BoostingParams
from ebbtide.operators import labels
from ebbtide.operators.encoding import domain_dictionary
from ebbtide.operators.features import build_model_input
from ebbtide.operators.labels import NEXT_MONTH_RULE, ChurnRule
from ebbtide.operators.predictions import apply_threshold
from ebbtide.operators.series import (
    VIEWS_SERIES,
    fill_gaps,
    fill_to_end,
    last_date,
    get_latest_rows,
    get_recent_rows,
)
from ebbtide.sources.scratch import stored
from ebbtide.sources.tables import materialize


def active_on_last_date(
    daily: DataFrame, rule: ChurnRule = NEXT_MONTH_RULE
) -> DataFrame:
    """Return one row per domain with a positive trailing mean, as of the table's last date."""
    recent = fill_gaps(
        get_recent_rows(daily, rule.baseline_days + 1), through=last_date(daily)
    )
    return get_latest_rows(labels.trailing_mean(recent, rule)).filter(
        F.col(rule.baseline_column) > 0
    )


def publish_forecast(
    daily: DataFrame,
    store: ModelStore,
    params: BoostingParams = DEFAULT_PARAMS,
    rule: ChurnRule = NEXT_MONTH_RULE,
) -> DataFrame:
    """Write risk scores for all recently active domains as of the table's last date.

    The model is trained only on complete label horizons, where a domain that stops appearing
    counts as churned.
    """
    dictionary = stored(domain_dictionary(daily))
    labelled = labels.add_churn_label(fill_to_end(daily), rule, full_horizon=True)
    training_set = TrainingSet(
        stored(build_model_input(labelled, dictionary, rule)), dictionary, rule
    )
    model = training_set.fit(params)
    store.save(model)
    scored = model.score_risk(active_on_last_date(daily, rule))
    forecast = apply_threshold(scored, store.threshold).select(
        *VIEWS_SERIES.columns, rule.baseline_column, "risk_score", "predicted_churn"
    )
    return materialize(forecast, f"{store.root}/forecast")


def evaluate_forecast(
    forecast: DataFrame,
    daily_actuals: DataFrame,
    store: ModelStore,
    rule: ChurnRule = NEXT_MONTH_RULE,
) -> DataFrame:
    """Add ``actual_churn`` from subsequent daily counts and write evaluation reports."""
    outcomes = labels.with_actual_churn(forecast, daily_actuals, rule)
    materialized_outcomes = store.report(forecast_outcomes=outcomes)[
        "forecast_outcomes"
    ]
    store.assess(materialized_outcomes.withColumnRenamed("actual_churn", "churn"))
    return materialized_outcomes
