"""Incremental updates to the daily table without rewriting its full history.

The table is partitioned by ``event_date`` and supports only one writer at a time.
"""

import datetime as dt
import logging
import posixpath
from dataclasses import dataclass, replace
from typing import Self
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.functions.dates import explode_date_range
from ebbtide.operators.series import VIEWS_SERIES, aggregate_daily, compute_key_spans
from ebbtide.sources import files, schemas, tables
from ebbtide.sources.scratch import broadcast_if_small, materialize_with_aggregate

log = logging.getLogger(__name__)

_PENDING, _DONE = ".pending", ".done"


@dataclass(frozen=True)
class DailyBatch:
    """Materialized daily totals for a batch of valid rows, and the dates they cover."""

    sums: DataFrame
    dates: list[dt.date]

    @classmethod
    def of(cls, clean_df: DataFrame) -> Self:
        """Build a batch by aggregating valid rows that have an ``event_date``."""
        totals_df, dates = materialize_with_aggregate(
            aggregate_daily(clean_df), F.collect_set("event_date")
        )
        return cls(totals_df, sorted(dates))

    def extend(self, spans_df: DataFrame) -> DataFrame:
        """Return each batch domain's ``start_date`` and ``end_date``, extended to cover the batch.

        The result also includes the previous span as ``old_start`` and ``old_end`` (null for new
        domains), and the batch's span as ``batch_start`` and ``batch_end``.
        """
        span_columns = ("domain_code", "start_date", "end_date")
        batch_spans_df = (
            compute_key_spans(self.sums)
            .select(*span_columns)
            .toDF("domain_code", "batch_start", "batch_end")
        )
        existing_spans_df = spans_df.select(*span_columns).toDF(
            "domain_code", "old_start", "old_end"
        )
        return (
            batch_spans_df.join(existing_spans_df, "domain_code", "left")
            .withColumn("start_date", F.least("old_start", "batch_start"))
            .withColumn("end_date", F.greatest("old_end", "batch_end"))
        )


@dataclass(frozen=True)
class DailyTable:
    """Daily view counts per domain, stored at ``path``."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table does not exist yet."""
        return tables.scan_if_present(self.spark, self.path, schemas.DAILY)

    def read_dates(self, dates: list[dt.date]) -> DataFrame:
        """Read the given date partitions."""
        return tables.scan_dates(self.spark, self.path, schemas.DAILY, dates)

    def excerpt(
        self, ranges_df: DataFrame, date_filter: Column | bool = True
    ) -> DataFrame:
        """Read each listed domain from ``first_day`` to ``last_day``, zero-filling missing bounds.

        The result includes the other columns of ``ranges_df``. Only partitions whose
        ``event_date`` is within a range and satisfies ``date_filter`` are scanned.
        """
        ranges_df = broadcast_if_small(ranges_df)
        distinct_ranges_df = ranges_df.drop("domain_code").distinct()
        candidate_dates_df = distinct_ranges_df.withColumn(
            VIEWS_SERIES.date, explode_date_range("first_day", "last_day")
        )
        dates = (
            candidate_dates_df.filter(F.lit(date_filter))
            .agg(F.collect_set(VIEWS_SERIES.date))
            .first()[0]
        )
        is_in_range = F.col(VIEWS_SERIES.date).between(
            F.col("first_day"), F.col("last_day")
        )
        in_range_df = (
            self.read_dates(dates).join(ranges_df, "domain_code").filter(is_in_range)
        )
        bounds_df = ranges_df.withColumn(
            VIEWS_SERIES.date, F.explode(F.array("first_day", "last_day"))
        )
        padded_df = in_range_df.unionByName(
            bounds_df.withColumn(VIEWS_SERIES.value, F.lit(0))
        )
        series_by_range = replace(VIEWS_SERIES, keys=tuple(ranges_df.columns))
        return aggregate_daily(padded_df.repartition("domain_code"), series_by_range)

    def replace(self, daily: DataFrame) -> None:
        """Overwrite the entire table with ``daily``."""
        tables.replace_table(daily, self.path, [tables.DATE_PARTITION])

    def backfill(
        self, clean_df: DataFrame, start_date: dt.date, end_date: dt.date
    ) -> None:
        """Idempotently recompute ``start_date`` to ``end_date``, inclusive, from valid rows."""
        self.recompute(
            clean_df,
            {
                start_date + dt.timedelta(n)
                for n in range((end_date - start_date).days + 1)
            },
        )

    def recompute(self, clean_df: DataFrame, dates: set[dt.date]) -> None:
        """Recompute the given date partitions from valid rows, truncating any without input."""
        self._finish_pending()
        batch = DailyBatch.of(clean_df.filter(F.col("event_date").isin(sorted(dates))))
        tables.replace_partitions(batch.sums, self.path)
        unmodified_dates = set(
            tables.list_partition_dates(self.spark, self.path)
        ).difference(batch.dates)
        tables.truncate_date_partitions(
            self.spark, self.path, schemas.DAILY, unmodified_dates & dates
        )

    def merge(self, batch: DailyBatch, batch_id: str) -> None:
        """Add a batch to the stored counts, exactly once per ``batch_id``.

        Only the batch's date partitions are read and rewritten. The merged rows are staged inside
        the table directory, and a pending marker is written before any partition changes. Crash
        recovery reapplies the staged rows, so the batch is not double-counted.
        """
        self._finish_pending()
        marker_prefix = f"{self._notes}/batch-{quote(batch_id, safe='')}"
        if files.exists(self.spark, marker_prefix + _DONE):
            log.info("batch %s is already part of %s", batch_id, self.path)
            return
        with files.working_folder(self.spark, self._notes, "rows") as staging_dir:
            merged_df = aggregate_daily(
                self.read_dates(batch.dates).unionByName(batch.sums)
            )
            merged_df.write.mode("append").parquet(staging_dir)
            files.create_text(
                self.spark, marker_prefix + _PENDING, posixpath.basename(staging_dir)
            )
            self._finish_pending()

    @property
    def _notes(self) -> str:
        return f"{self.path}/_merges"

    def _finish_pending(self) -> None:
        tables.complete_pending_swap(self.spark, self.path)
        for marker_name in files.list_matching_names(
            self.spark, self._notes, f"*{_PENDING}"
        ):
            marker_prefix = f"{self._notes}/{marker_name.removesuffix(_PENDING)}"
            staging_name = files.read_text(self.spark, marker_prefix + _PENDING)
            merged_df = tables.scan_table(
                self.spark, f"{self._notes}/{staging_name}", schemas.DAILY
            )
            tables.replace_partitions(merged_df, self.path)
            files.rename(self.spark, marker_prefix + _PENDING, marker_prefix + _DONE)
