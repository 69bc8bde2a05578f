"""The latest churn risk per domain, updated as batches are merged into the daily table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.model.churn_model import ChurnModel
from ebbtide.operators.features import get_latest_day_features
from ebbtide.operators.predictions import DEFAULT_THRESHOLD, apply_threshold
from ebbtide.operators.series import VIEWS_SERIES, compute_key_spans
from ebbtide.sources import files, tables
from ebbtide.sources.scratch import stored
from ebbtide.streaming.daily_table import DailyBatch, DailyTable


@dataclass(frozen=True)
class RiskTable:
    """One row per domain, with its date span and latest risk score (null until its second day)."""

    daily: DailyTable
    path: str
    model: ChurnModel

    def read(self, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
        """Read the current non-null risk scores and apply the decision threshold."""
        scores_df = tables.scan_table(self.daily.spark, self.path).dropna(
            subset="risk_score"
        )
        return apply_threshold(scores_df.drop("start_date", "end_date"), threshold)

    def rebuild(self) -> None:
        """Rescore all domains. Required after the model changes."""
        tables.replace_table(
            self._scored(compute_key_spans(self.daily.read())), self.path
        )

    def refresh(self, batch: DailyBatch) -> None:
        """Rescore the domains in a merged batch, reading only their lookback windows."""
        if not files.exists(self.daily.spark, self.path):
            self.rebuild()
            return
        current_df = tables.scan_table(self.daily.spark, self.path)
        unchanged_df = current_df.join(batch.sums, "domain_code", "left_anti")
        tables.replace_table(
            unchanged_df.unionByName(self._scored(batch.extend(current_df))), self.path
        )

    def _scored(self, spans_df: DataFrame) -> DataFrame:
        spans_df = stored(spans_df.select("domain_code", "start_date", "end_date"))
        rule = self.model.rule
        baseline_start = F.greatest(
            "start_date", F.date_sub("end_date", rule.baseline_days)
        )
        windows_df = spans_df.select(
            "domain_code",
            baseline_start.alias("first_day"),
            F.col("end_date").alias("last_day"),
        )
        features_df = get_latest_day_features(self.daily.excerpt(windows_df), rule)
        scores_df = self.model.score_any(features_df).select(
            *VIEWS_SERIES.columns, rule.baseline_column, "is_unseen", "risk_score"
        )
        return spans_df.join(scores_df, "domain_code", "left")
