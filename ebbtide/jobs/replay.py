"""Repair and reprocess quarantined rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.operators import quality
from ebbtide.operators.parsing import with_event_date
from ebbtide.operators.series import VIEWS_SERIES, aggregate_daily
from ebbtide.operators.spreading import task_count
from ebbtide.sources import schemas, tables
from ebbtide.sources.scratch import materialize_with_aggregate
from ebbtide.sources.tables import DATE_PARTITION
from ebbtide.streaming.daily_table import DailyTable


def tidy_code(code: Column) -> Column:
    """Normalize a domain code by trimming spaces and tabs and lowercasing ASCII letters."""
    return F.translate(F.btrim(code, F.lit(" \t")), ascii_uppercase, ascii_lowercase)


@dataclass(frozen=True)
class RoutedTables:
    """The clean, quarantine and daily aggregate tables stored under ``root``.

    Clean rows are partitioned by the ``replay`` that added them (0 for the initial load) and by
    date. Quarantined rows record the number of the last completed replay. Daily totals cover only
    clean rows.
    """

    spark: SparkSession
    root: str
    rules: Sequence[quality.Rule] = quality.RULES

    @property
    def daily(self) -> DailyTable:
        """The table of view counts per domain and day."""
        return DailyTable(self.spark, f"{self.root}/daily")

    def clean(self) -> DataFrame:
        """Read the rows that passed validation."""
        return tables.scan_table(
            self.spark, f"{self.root}/clean", f"{schemas.CLEAN}, replay int"
        )

    def quarantine(self) -> DataFrame:
        """Read the rows that still fail validation, with their original values."""
        schema = f"{schemas.QUARANTINE}, replay int"
        return tables.scan_table(self.spark, f"{self.root}/quarantine", schema)

    def load(self, parsed_df: DataFrame) -> None:
        """Run a full refresh of all three tables from parsed rows."""
        df = with_event_date(parsed_df).withColumn("replay", F.lit(0))
        valid_df = quality.filter_valid_rows(df, self.rules)
        # Each write task sorts all its rows. Range partitioning balances the tasks, even when a
        # hot domain skews a single day.
        num_tasks = task_count(self.spark, parsed_df.count())
        balanced_df = valid_df.repartitionByRange(
            num_tasks,
            DATE_PARTITION,
            *VIEWS_SERIES.keys,
            F.xxhash64(*parsed_df.columns),
        )
        partition_cols = ["replay", DATE_PARTITION]
        tables.replace_table(
            balanced_df, f"{self.root}/clean", partition_cols, rebalance=False
        )
        tables.replace_table(
            quality.quarantine(df, self.rules), f"{self.root}/quarantine"
        )
        self.daily.replace(aggregate_daily(self.clean()))

    def replay(self, repair: Callable[[Column], Column] = tidy_code) -> None:
        """Repair domain codes, move newly valid rows to the clean table and recompute their dates.

        The quarantine table is written last. Until then, a retry reuses the same replay number and
        overwrites this attempt's output, so a failure at any point cannot lose or duplicate rows.
        """
        quarantine_df = self.quarantine()
        if not (first_row := quarantine_df.select("replay").first()):
            return
        replay_id = first_row.replay + 1
        repaired_df = quarantine_df.withColumn(
            "original", F.col("domain_code")
        ).withColumn("domain_code", repair(F.col("domain_code")))
        is_valid = F.coalesce(quality.is_valid(self.rules), F.lit(False))
        self._recover(
            repaired_df.filter(is_valid).drop("original", "dq_reason", "replay"),
            replay_id,
        )
        column_updates = {"domain_code": F.col("original"), "replay": F.lit(replay_id)}
        invalid_df = (
            repaired_df.filter(~is_valid)
            .withColumns(column_updates)
            .select(quarantine_df.columns)
        )
        tables.replace_table(invalid_df, f"{self.root}/quarantine")

    def recovery_report(self) -> DataFrame:
        """Return the stored daily totals with the row and view counts recovered by replays."""
        recovered_df = (
            self.clean()
            .filter(F.col("replay") > 0)
            .groupBy(VIEWS_SERIES.identity)
            .agg(
                F.count("*").alias("recovered_rows"),
                F.sum(VIEWS_SERIES.value).alias("recovered_views"),
            )
        )
        return (
            self.daily.read()
            .join(recovered_df, VIEWS_SERIES.identity, "left")
            .fillna(0)
        )

    def _recover(self, df: DataFrame, replay_id: int) -> None:
        """Write a replay's rows, overwriting any earlier attempt, and recompute daily totals."""
        replay_path = f"{self.root}/clean/replay={replay_id}"
        df, dates = materialize_with_aggregate(df, F.collect_set(DATE_PARTITION))
        stale_dates = set(
            tables.list_partition_dates(self.spark, replay_path)
        ).difference(dates)
        tables.truncate_date_partitions(
            self.spark, replay_path, schemas.CLEAN, stale_dates
        )
        tables.replace_partitions(df, replay_path)
        self.daily.recompute(self.clean(), stale_dates.union(dates))
