"""Dashboard tables built from labelled daily rows: churn rates, funnel and cohort heatmap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.functions.columns import explode_rows
from ebbtide.functions.dates import DAYS_PER_WEEK, GRAINS, period_start
from ebbtide.operators.series import VIEWS_SERIES, SeriesColumns

FUNNEL_STAGES = (0, 7, 14, 30, 60, 90)
EARLY_CHURN_DAYS = FUNNEL_STAGES[-1]


def build_retention_base(
    features: DataFrame, series: SeriesColumns = VIEWS_SERIES
) -> DataFrame:
    """Select the series columns and ``churn``, with each key's first labelled date as ``join_date``."""
    join_date = F.first(series.date).over(series.to_date)
    return features.select(*series.columns, "churn", join_date.alias("join_date"))


def churn_rate(
    labelled: DataFrame,
    grains: Sequence[str] = (*GRAINS, "weekday"),
    series: SeriesColumns = VIEWS_SERIES,
) -> DataFrame:
    """Compute the share of churn rows per period, identified by its start date or weekday number."""

    def format_period(grain: str) -> Column:
        period = (
            F.weekday(series.date)
            if grain == "weekday"
            else period_start(series.date, grain)
        )
        return period.cast("string")

    daily_totals = labelled.groupBy(series.date).agg(
        F.count("*").alias("labelled_rows"), F.sum("churn").alias("churn_rows")
    )
    return (
        daily_totals.select(
            "*",
            explode_rows(
                {"grain": grain, "period": format_period(grain)} for grain in grains
            ),
        )
        .groupBy("grain", "period")
        .agg(*(F.sum(name).alias(name) for name in ("labelled_rows", "churn_rows")))
        .withColumn("churn_rate", F.col("churn_rows") / F.col("labelled_rows"))
    )


def compute_tenures(
    labelled: DataFrame, series: SeriesColumns = VIEWS_SERIES
) -> DataFrame:
    """Compute the days from each key's join date to its last labelled date and first churn, if any."""
    join_date = F.min(series.date)
    first_churn_date = F.min(F.when(F.col("churn") == 1, F.col(series.date)))
    return labelled.groupBy(*series.keys).agg(
        F.datediff(F.max(series.date), join_date).alias("days_observed"),
        F.datediff(first_churn_date, join_date).alias("days_to_churn"),
    )


def churn_funnel(
    labelled: DataFrame,
    stages: Sequence[int] = FUNNEL_STAGES,
    series: SeriesColumns = VIEWS_SERIES,
) -> DataFrame:
    """Count the keys observed through each stage, and how many of them had not churned by then."""

    def build_stage_aggs(stage_days: int) -> dict[str, Column | int]:
        is_observed = F.col("days_observed") >= stage_days
        is_retained = F.coalesce(F.col("days_to_churn") > stage_days, F.lit(True))
        return {
            "stage_days": stage_days,
            "observed_domains": F.count_if(is_observed),
            "retained_domains": F.count_if(is_observed & is_retained),
        }

    return (
        compute_tenures(labelled, series)
        .select(explode_rows(map(build_stage_aggs, stages)))
        .withColumn(
            "retention_rate", F.try_divide("retained_domains", "observed_domains")
        )
    )


def compute_survival_curve(
    labelled: DataFrame, series: SeriesColumns = VIEWS_SERIES
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of keys not yet churned, by tenure in days.

    Unlike the funnel, this also uses keys with short observation periods: they stay at risk until
    their last observed date, when they are ``censored``.
    """
    exit_counts = (
        compute_tenures(labelled, series)
        .groupBy(F.coalesce("days_to_churn", "days_observed").alias("tenure_days"))
        .agg(F.count("*").alias("exits"), F.count("days_to_churn").alias("churned"))
    )
    # The aggregation leaves one row per tenure day, so unpartitioned windows are safe here.
    at_risk = F.sum("exits").over(Window.orderBy(F.desc("tenure_days")))
    hazard = F.col("churned") / F.col("at_risk")
    survival = F.product(1 - hazard).over(Window.orderBy("tenure_days"))
    return exit_counts.withColumn("at_risk", at_risk).select(
        "tenure_days",
        "at_risk",
        "churned",
        (F.col("exits") - F.col("churned")).alias("censored"),
        survival.alias("survival"),
    )


def build_key_overview(
    labelled: DataFrame,
    latest: Sequence[str] = (VIEWS_SERIES.value,),
    series: SeriesColumns = VIEWS_SERIES,
) -> DataFrame:
    """Return each key's join date, first churn date and most recent values of the ``latest`` columns.

    ``early_churn`` is null for keys that have not churned and have been observed for fewer than
    ``EARLY_CHURN_DAYS`` days.
    """
    date_col = F.col(series.date)
    join_date = F.min(date_col)
    last_date = F.max(date_col)
    first_churn_date = F.min(F.when(F.col("churn") == 1, date_col))
    early_cutoff = F.date_add(join_date, EARLY_CHURN_DAYS)
    is_early_churn = F.when(first_churn_date <= early_cutoff, True).when(
        last_date >= early_cutoff, False
    )
    return labelled.groupBy(*series.keys).agg(
        join_date.alias("join_date"),
        last_date.alias("last_date"),
        F.trunc(join_date, "week").alias("cohort_week"),
        first_churn_date.alias("first_churn_date"),
        is_early_churn.alias("early_churn"),
        *(F.max_by(name, date_col).alias(name) for name in latest),
    )


def cohort_matrix(
    retention: DataFrame, series: SeriesColumns = VIEWS_SERIES
) -> DataFrame:
    """Count keys by cohort week and age in weeks, with the share that had no churn at that age."""
    age_weeks = (F.datediff(series.date, "join_date") / DAYS_PER_WEEK).cast("int")
    return (
        retention.withColumns(
            {"cohort_week": period_start("join_date", "week"), "age_weeks": age_weeks}
        )
        .groupBy(*series.keys, "cohort_week", "age_weeks")
        .agg(F.max("churn").alias("churn"))
        .groupBy("cohort_week", "age_weeks")
        .agg(
            F.count("*").alias("domains"),
            F.count_if(F.col("churn") == 0).alias("retained_domains"),
        )
        .withColumn("retention_rate", F.col("retained_domains") / F.col("domains"))
    )
