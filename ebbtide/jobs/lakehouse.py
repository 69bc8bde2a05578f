"""Bronze, silver and gold tables under one directory, from raw text to daily churn labels."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.jobs import gold
from ebbtide.operators.labels import DEFAULT_RULE, ChurnRule
from ebbtide.operators.parsing import new_run_id
from ebbtide.operators.quality import RULES, Rule
from ebbtide.operators.series import aggregate_daily
from ebbtide.sources import tables
from ebbtide.streaming.bronze import BronzeTable
from ebbtide.streaming.daily_table import DailyTable
from ebbtide.streaming.silver import SilverTables
from ebbtide.streaming.sinks import await_all_or_stop, for_each_batch

REFRESH_FILES_PER_BATCH = 5_000


@dataclass(frozen=True)
class Lakehouse:
    """All lakehouse tables under ``root``. Every method is safe to retry after a failure."""

    spark: SparkSession
    root: str
    quality_rules: Sequence[Rule] = RULES
    churn_rule: ChurnRule = DEFAULT_RULE

    @property
    def bronze(self) -> BronzeTable:
        """The bronze table of raw log lines."""
        return BronzeTable(self.spark, f"{self.root}/bronze")

    @property
    def silver(self) -> SilverTables:
        """The current clean and quarantine tables."""
        return SilverTables.current(
            self.spark, f"{self.root}/silver", self.quality_rules
        )

    @property
    def gold_root(self) -> str:
        """The root directory of the gold tables."""
        return f"{self.root}/gold"

    @property
    def daily(self) -> DailyTable:
        """View counts per domain and day."""
        return DailyTable(self.spark, f"{self.gold_root}/{gold.DAILY}")

    def read_gold(self, name: str) -> DataFrame:
        """Read a table written by ``jobs.gold``."""
        return tables.scan_table(self.spark, f"{self.gold_root}/{name}")

    def create_views(self) -> None:
        """Register the current state of each table as a temporary view in this session."""
        views = {
            "bronze_lines": self.bronze.read(),
            "silver_clean": self.silver.clean(),
            "silver_quarantine": self.silver.quarantine(),
            "silver_rule_counts": self.silver.rule_counts(),
            "gold_daily": self.daily.read(),
        }
        for name in (gold.PATCHED, gold.FEATURES, gold.RETENTION):
            views[f"gold_{name}"] = self.read_gold(name)
        for name, table in views.items():
            table.createOrReplaceTempView(name)

    def update(self, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
        """Ingest new files, update all tables, and return the retention table."""
        self.incremental_load(landing_dir, files_per_batch)
        return self.rebuild_labels()

    def incremental_load(
        self, landing_dir: str, files_per_batch: int | None = None
    ) -> str:
        """Load only new files into the bronze, silver and daily tables, and return the run id."""
        self.bronze.load(landing_dir, files_per_batch)
        return self._load(self.silver, self.bronze.stream(files_per_batch))

    def full_refresh(
        self,
        bronze_stream: DataFrame | None = None,
        files_per_batch: int = REFRESH_FILES_PER_BATCH,
    ) -> str:
        """Rebuild the silver and daily tables from all bronze data, and return the run id.

        Use this after changing the quality rules. Readers see the old tables until it completes,
        and a failed run resumes from its last batch. ``bronze_stream`` is an optional source to
        read instead of this lakehouse's bronze table, which is never modified.
        """
        next_silver = self.silver.successor()
        lines = (
            self.bronze.stream(files_per_batch)
            if bronze_stream is None
            else bronze_stream
        )
        run_id = self._load(next_silver, lines)
        next_silver.activate()
        return run_id

    def rebuild_labels(self) -> DataFrame:
        """Overwrite the gap-filled, feature and retention tables; return the retention table."""
        gap_filled = gold.write_gap_filled(self.daily.read(), self.gold_root)
        features = gold.write_features(gap_filled, self.gold_root, self.churn_rule)
        return gold.write_retention(features, self.gold_root)

    def _load(self, silver: SilverTables, bronze_stream: DataFrame) -> str:
        run_id = new_run_id()
        silver.load(bronze_stream, run_id)
        silver.write_report(run_id)
        self._refresh_daily(silver)
        return run_id

    def _refresh_daily(self, silver: SilverTables) -> None:
        """Recompute the date partitions that have new clean rows, however late they arrive.

        The first batch of a silver generation overwrites the whole table, so no stale partitions
        from an earlier generation remain.
        """
        rollup = aggregate_daily(silver.clean())

        def recompute_partitions(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id == 0:
                self.daily.replace(rollup)
            else:
                affected_dates = [
                    row.event_date for row in batch_df.distinct().collect()
                ]
                updates = rollup.filter(F.col("event_date").isin(affected_dates))
                tables.replace_partitions(updates, self.daily.path)

        if silver.clean().isEmpty():
            self.daily.replace(rollup)
        else:
            date_stream = silver.clean_stream().select("event_date")
            await_all_or_stop(
                for_each_batch(
                    date_stream, recompute_partitions, silver.path("progress/daily")
                )
            )
