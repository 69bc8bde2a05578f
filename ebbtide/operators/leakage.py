"""Target leakage detection: find columns that predict the label suspiciously well on their own."""

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from ebbtide.functions.columns import explode_rows
from ebbtide.operators.labels import looks_ahead
from ebbtide.operators.metrics import compute_ranking_metrics
from ebbtide.operators.series import VIEWS_SERIES, SeriesColumns


def build_leakage_report(
    features: DataFrame, series: SeriesColumns = VIEWS_SERIES
) -> DataFrame:
    """Compute the exact ROC-AUC of each feature column, treating lower values as higher risk.

    Only non-null values are ranked and included in ``row_count``. Integer columns are ranked
    separately, because casting large integers to double loses precision and introduces ties.
    """
    feature_cols = [
        name for name in features.columns if name not in (*series.identity, "churn")
    ]
    scores_by_type = defaultdict(list)
    for index, name in enumerate(feature_cols):
        is_integer = isinstance(features.schema[name].dataType, IntegralType)
        value = F.col(name).cast("long" if is_integer else "double")
        risk_score = F.bitwise_not(value) if is_integer else -value
        scores_by_type[is_integer].append(
            {"column_no": index, "risk_score": risk_score}
        )
    metric_dfs = (
        compute_ranking_metrics(
            features.select(explode_rows(scores), "churn").dropna(), by=["column_no"]
        )
        for scores in scores_by_type.values()
    )
    all_metrics_df = reduce(DataFrame.union, metric_dfs)
    all_columns_df = features.sparkSession.range(1).select(
        explode_rows(
            {"column_no": index, "column_name": name, "looks_ahead": looks_ahead(name)}
            for index, name in enumerate(feature_cols)
        )
    )
    return (
        all_columns_df.join(all_metrics_df, "column_no", "left")
        .select("column_name", "looks_ahead", "row_count", "roc_auc")
        .fillna({"row_count": 0})
    )
