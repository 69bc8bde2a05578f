"""Streaming updates of daily counts, KPIs and data quality metrics from parsed rows.

Counts per domain and day are stored in the daily table, not in Spark's state store: arbitrarily
late rows are accepted, so that state could never be evicted and would grow with the full history.
"""

from collections.abc import Sequence
from concurrent.futures import Future
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ebbtide.functions.dates import utc_date
from ebbtide.operators import quality
from ebbtide.operators.engagement import daily_kpis
from ebbtide.operators.parsing import with_event_date
from ebbtide.sources import schemas, tables
from ebbtide.sources.scratch import scratch_scope
from ebbtide.streaming.daily_table import DailyBatch, DailyTable
from ebbtide.streaming.sinks import for_each_batch, with_state_partitions

MONITOR_STATE_PARTITIONS = 4


class DerivedTable(Protocol):
    """A table that is computed from the daily table."""

    def refresh(self, batch: DailyBatch) -> None:
        """Recompute the rows affected by a merged batch. Must be idempotent."""


@dataclass(frozen=True)
class KpiTable:
    """Daily views, active domains and diversity, partitioned by date."""

    daily: DailyTable
    path: str

    def refresh(self, batch: DailyBatch) -> None:
        """Recompute and overwrite the partitions for the batch's dates."""
        tables.replace_partitions(
            daily_kpis(self.daily.read_dates(batch.dates)), self.path
        )

    def read(self) -> DataFrame:
        """Read the current KPIs."""
        spark = self.daily.spark
        schema = daily_kpis(tables.create_empty_df(spark, schemas.DAILY)).schema
        return tables.scan_if_present(spark, self.path, schema)


def upsert_daily(
    parsed_df: DataFrame,
    daily_table: DailyTable,
    checkpoint_path: str,
    derived_tables: Sequence[DerivedTable] = (),
    rules: Sequence[quality.Rule] = quality.RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each batch's valid rows into ``daily_table`` exactly once; refresh derived tables."""
    # The query ID is stable across restarts, but is only available after the query starts.
    query_id: Future[str] = Future()

    def upsert_batch(valid_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(daily_table.spark):
            batch = DailyBatch.of(valid_df)
            if batch.dates:
                daily_table.merge(batch, f"{query_id.result()}-{batch_id}")
                for table in derived_tables:
                    table.refresh(batch)

    query = for_each_batch(
        with_event_date(quality.filter_valid_rows(parsed_df, rules)),
        upsert_batch,
        checkpoint_path,
        every,
    )
    query_id.set_result(query.id)
    return query


def monitor_quality(
    parsed_df: DataFrame,
    path: str,
    checkpoint_path: str,
    rules: Sequence[quality.Rule] = quality.RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a table of pass and fail counts per ``ingest_date`` and rule.

    The state is one row per calendar day, so it never needs to be evicted from the state store.
    """
    parsed_df = with_state_partitions(parsed_df, MONITOR_STATE_PARTITIONS)
    dated_df = parsed_df.withColumn("ingest_date", utc_date("ingested_at"))
    metrics_df = quality.compute_expectation_metrics(
        dated_df, rules, by=["ingest_date"]
    )

    def write_metrics(batch_df: DataFrame, _: int) -> None:
        tables.replace_table(batch_df, path)

    return for_each_batch(
        metrics_df, write_metrics, checkpoint_path, every, output_mode="complete"
    )
