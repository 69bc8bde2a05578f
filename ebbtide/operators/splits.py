"""Train/test splits and cross-validation folds for labelled daily rows."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.operators.labels import DEFAULT_RULE
from ebbtide.operators.metrics import class_count_aggs
from ebbtide.operators.ordering import GlobalOrder
from ebbtide.operators.series import VIEWS_SERIES, SeriesColumns, last_date

DEFAULT_FOLDS = 5
DEFAULT_SEED = 42


def class_balance(labelled: DataFrame) -> DataFrame:
    """Return one row with ``pos`` and ``neg`` counts and the churn class weight that balances them."""
    pos_weight = F.col("neg") / F.greatest("pos", F.lit(1))
    return labelled.agg(*class_count_aggs()).withColumn("scale_pos_weight", pos_weight)


def assign_stratified_folds(
    labelled: DataFrame,
    num_folds: int = DEFAULT_FOLDS,
    seed: int = DEFAULT_SEED,
    series: SeriesColumns = VIEWS_SERIES,
) -> DataFrame:
    """Add a ``fold`` from 0 to ``num_folds - 1``, stratified by churn label.

    Rows in each class are randomly ordered and assigned round-robin, so a class's fold sizes differ
    by at most one. The input is read twice, so pass a materialized table.
    """
    random_order = GlobalOrder.shuffled(labelled, series.identity, seed, by=["churn"])
    return random_order.numbered("fold").withColumn(
        "fold", (F.col("fold") % num_folds).cast("int")
    )


def get_cutoff_date(
    daily: DataFrame, days: int = 28, series: SeriesColumns = VIEWS_SERIES
) -> Column:
    """Return the table's latest date minus ``days``."""
    return F.date_sub(last_date(daily, series), days)


def split_by_time(
    labelled: DataFrame,
    cutoff: Column | dt.date,
    embargo_days: int = DEFAULT_RULE.horizon,
    series: SeriesColumns = VIEWS_SERIES,
) -> DataFrame:
    """Add a ``split`` column: ``train`` before the cutoff and ``test`` on or after it.

    The last ``embargo_days`` days before the cutoff are dropped to prevent leakage, because their
    labels are derived from counts in the test period.
    """
    days_to_cutoff = F.datediff(F.lit(cutoff), series.date)
    split = F.when(days_to_cutoff <= 0, "test").when(
        days_to_cutoff > embargo_days, "train"
    )
    return labelled.withColumn("split", split).filter(F.col("split").isNotNull())
