"""Churn labels that are updated incrementally as batches are merged into the daily table."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.operators.labels import (
    DEFAULT_RULE,
    FUTURE_MIN,
    ChurnRule,
    build_feature_table,
)
from ebbtide.operators.series import VIEWS_SERIES, compute_key_spans
from ebbtide.operators.spreading import spread
from ebbtide.sources import files, schemas, tables
from ebbtide.sources.scratch import stored
from ebbtide.streaming.daily_table import DailyBatch, DailyTable

_COLUMNS = [*VIEWS_SERIES.columns, FUTURE_MIN, "threshold", "churn"]
_SPAN_COLUMNS = ["domain_code", "start_date", "end_date"]


def _as_revision(labels_df: DataFrame, revision: int) -> DataFrame:
    return labels_df.select(*_COLUMNS, F.lit(revision).alias("revision"))


@dataclass(frozen=True)
class LabelTable:
    """Merge-on-read label table: a full snapshot plus one incremental ``revision`` per batch.

    Late-arriving rows and reactivated domains change a few labels on almost every date, so
    overwriting partitions would rewrite the full history each time. Instead, reads select the
    latest revision per domain and date. The table is rebuilt after ``max_revisions`` to limit
    read cost.

    A small companion table stores each domain's first and last date, so a refresh can determine
    which dates it needs without scanning the history. It is always written after the labels.
    """

    daily: DailyTable
    path: str
    rule: ChurnRule = DEFAULT_RULE
    max_revisions: int = 50

    def read(self) -> DataFrame:
        """Return the latest label for each labelled domain and date.

        Revisions are written sorted by domain and date. Shuffling by domain preserves those sorted
        runs, so a single sort merges them to find the latest row for each date.
        """
        revisions_df = tables.scan_if_present(
            self.daily.spark, self.path, schemas.LABEL_REVISIONS
        )
        revision_window = Window.partitionBy(*VIEWS_SERIES.keys).orderBy(
            VIEWS_SERIES.date, F.desc("revision")
        )
        is_same_day = (
            F.lag(VIEWS_SERIES.date)
            .over(revision_window)
            .eqNullSafe(F.col(VIEWS_SERIES.date))
        )
        is_outdated = is_same_day & F.lag("revision").over(revision_window).isNotNull()
        flagged_df = spread(revisions_df, VIEWS_SERIES.keys).withColumn(
            "is_outdated", is_outdated
        )
        return flagged_df.filter(~F.col("is_outdated")).select(_COLUMNS)

    def rebuild(self) -> None:
        """Recompute all labels and domain spans from the full daily table."""
        labels_df = build_feature_table(self.daily.read(), self.rule)
        tables.replace_table(
            _as_revision(labels_df, 0), self.path, ["revision"], rebalance=False
        )
        tables.replace_table(
            compute_key_spans(self.daily.read()).select(_SPAN_COLUMNS), self._spans_path
        )

    def refresh(self, batch: DailyBatch) -> None:
        """Recompute the labels that a merged batch can affect."""
        spark = self.daily.spark
        revision = len(files.list_matching_names(spark, self.path, "revision=*"))
        is_initialized = revision > 0 and files.exists(spark, self._spans_path)
        if not is_initialized or revision > self.max_revisions:
            self.rebuild()
            return
        spans_df = tables.scan_table(spark, self._spans_path, schemas.SPANS)
        extended_spans_df = stored(batch.extend(spans_df))
        revision_df = _as_revision(self._affected_labels(extended_spans_df), revision)
        revision_df.write.mode("append").partitionBy("revision").parquet(self.path)
        unchanged_spans_df = spans_df.join(
            extended_spans_df, "domain_code", "left_anti"
        )
        tables.replace_table(
            unchanged_spans_df.union(extended_spans_df.select(_SPAN_COLUMNS)),
            self._spans_path,
        )

    @property
    def _spans_path(self) -> str:
        return f"{self.path}_spans"

    def _affected_labels(self, extended_spans_df: DataFrame) -> DataFrame:
        """Compute labels for the range (``since`` to ``until``) that changed counts can affect.

        A batch outside a domain's existing span also turns the gap between them into zero-view
        days. Those dates are labelled but do not need to be scanned.
        """
        lookback_days = self.rule.baseline_days
        horizon_days = self.rule.horizon
        date_col = F.col(VIEWS_SERIES.date)
        # If the batch and the existing span do not overlap, these two dates bound the gap.
        earlier_end = F.least("batch_end", "old_end")
        later_start = F.greatest("batch_start", "old_start")
        affected_start = F.date_sub(F.least("batch_start", earlier_end), horizon_days)
        affected_end = F.date_add(F.greatest("batch_end", later_start), lookback_days)
        ranges_df = extended_spans_df.select(
            "domain_code",
            affected_start.alias("since"),
            affected_end.alias("until"),
            F.greatest("start_date", F.date_sub(affected_start, lookback_days)).alias(
                "first_day"
            ),
            F.least("end_date", F.date_add(affected_end, horizon_days)).alias(
                "last_day"
            ),
            earlier_end.alias("pause_after"),
            later_start.alias("pause_before"),
        )
        is_in_gap = (date_col > F.col("pause_after")) & (
            date_col < F.col("pause_before")
        )
        series_by_range = replace(
            VIEWS_SERIES, keys=(*VIEWS_SERIES.keys, "since", "until")
        )
        labels_df = build_feature_table(
            self.daily.excerpt(ranges_df, ~is_in_gap), self.rule, series_by_range
        )
        return labels_df.filter(date_col.between(F.col("since"), F.col("until")))
