"""Stream parsed rows from a directory to update daily counts, KPIs, labels and rule counts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ebbtide.model.churn_model import ChurnModel
from ebbtide.operators.labels import DEFAULT_RULE, ChurnRule
from ebbtide.sources import schemas, tables
from ebbtide.streaming.daily_table import DailyTable
from ebbtide.streaming.label_table import LabelTable
from ebbtide.streaming.live import KpiTable, monitor_quality, upsert_daily
from ebbtide.streaming.risk_table import RiskTable
from ebbtide.streaming.sinks import await_all_or_stop, running


@dataclass(frozen=True)
class StreamingTables:
    """Tables under ``root`` updated from one stream of parsed rows; scoring needs a ``model``."""

    spark: SparkSession
    root: str
    churn_rule: ChurnRule = DEFAULT_RULE
    model: ChurnModel | None = None

    @property
    def daily(self) -> DailyTable:
        """View counts per domain and day. Overwrite with any historical data before streaming."""
        return DailyTable(self.spark, f"{self.root}/daily")

    @property
    def kpis(self) -> KpiTable:
        """Daily KPIs for every date seen in the stream."""
        return KpiTable(self.daily, f"{self.root}/kpis")

    @property
    def labels(self) -> LabelTable:
        """Churn labels for the entire daily table."""
        return LabelTable(self.daily, f"{self.root}/labels", self.churn_rule)

    @property
    def risks(self) -> RiskTable:
        """Risk scores for each domain's latest day."""
        if self.model is None:
            raise ValueError("risks are kept only with a model")
        return RiskTable(self.daily, f"{self.root}/risks", self.model)

    def rule_counts(self) -> DataFrame:
        """Return passed and failed row counts per ingest date and quality rule."""
        return tables.scan_if_present(
            self.spark, self._counts_path, schemas.DAILY_RULE_COUNTS
        )

    def follow(self, input_dir: str, trigger_interval: str | None = None) -> None:
        """Ingest new Parquet files in ``input_dir``; with ``trigger_interval``, keep running."""
        hourly_stream = tables.scan_stream(
            self.spark, input_dir, schemas.INPUTS["hourly_counts"]
        )
        checkpoint_dir = f"{self.root}/progress"
        derived_tables = [self.kpis, self.labels]
        if self.model:
            derived_tables.append(self.risks)
        quality_query = monitor_quality(
            hourly_stream,
            self._counts_path,
            f"{checkpoint_dir}/rule_counts",
            every=trigger_interval,
        )
        with running(quality_query):
            upsert_query = upsert_daily(
                hourly_stream,
                self.daily,
                f"{checkpoint_dir}/daily",
                derived_tables,
                every=trigger_interval,
            )
            await_all_or_stop(upsert_query, quality_query)

    @property
    def _counts_path(self) -> str:
        return f"{self.root}/rule_counts"
