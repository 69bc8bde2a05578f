"""The silver layer: parsed rows, split into clean and quarantine tables."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ebbtide.operators import quality
from ebbtide.operators.parsing import parse_bronze, with_run_id
from ebbtide.sources import files, schemas, tables
from ebbtide.streaming.sinks import (
    append_stream,
    await_all_or_stop,
    await_all_independently,
    for_each_batch,
    running,
)

CLEAN_TABLE = "clean"
_GENERATION = "generation-"
_BUILDING = "building-"


def _list_numeric_suffixes(spark: SparkSession, root: str, prefix: str) -> set[int]:
    names = files.list_matching_names(spark, root, f"{prefix}*")
    return {int(name.removeprefix(prefix)) for name in names}


@dataclass(frozen=True)
class SilverTables:
    """One generation of the silver tables and their streaming checkpoints.

    Tables and checkpoints must stay in sync, so a rebuild writes a new generation to a new
    directory, which readers see once it is activated. Older ones can then be deleted manually.
    """

    spark: SparkSession
    root: str
    generation: int = 0
    rules: Sequence[quality.Rule] = quality.RULES

    @classmethod
    def current(
        cls,
        spark: SparkSession,
        root: str,
        rules: Sequence[quality.Rule] = quality.RULES,
    ) -> Self:
        """Return the latest generation under ``root`` that is not still being built."""
        completed = _list_numeric_suffixes(
            spark, root, _GENERATION
        ) - _list_numeric_suffixes(spark, root, _BUILDING)
        return cls(spark, root, max(completed, default=0), rules)

    def successor(self) -> Self:
        """Return a generation that reprocesses all of bronze and is hidden until activated.

        An unfinished generation is resumed if it was started with the same rules.
        """
        in_progress = _list_numeric_suffixes(self.spark, self.root, _BUILDING)
        latest = replace(self, generation=max({self.generation, *in_progress}))
        rules_repr = repr(list(self.rules))
        if latest != self and files.read_text(self.spark, latest._marker) == rules_repr:
            return latest
        next_generation = replace(self, generation=latest.generation + 1)
        files.create_text(self.spark, next_generation._marker, rules_repr)
        return next_generation

    def activate(self) -> None:
        """Promote this successor to the current generation with a single rename."""
        files.rename(self.spark, self._marker, self.path("rules.txt"))

    def path(self, name: str) -> str:
        """Return the path of a table or directory in this generation."""
        return f"{self.root}/{_GENERATION}{self.generation:06d}/{name}"

    def load(self, bronze_df: DataFrame, run_id: str) -> None:
        """Load the clean and quarantine tables concurrently from a bronze stream."""
        with running(self._start_quarantine(bronze_df, run_id)):
            self.load_clean(bronze_df, run_id)

    def load_clean(self, bronze_df: DataFrame, run_id: str) -> None:
        """Append the new valid rows, and record how many rows passed and failed each rule."""
        parsed_df = parse_bronze(bronze_df)
        valid_df = quality.filter_valid_rows(with_run_id(parsed_df, run_id), self.rules)
        path = self.path(CLEAN_TABLE)
        checkpoint_path = self.path("progress/clean")
        with running(self._start_rule_counts(parsed_df, run_id)) as metrics_query:
            await_all_independently(
                append_stream(valid_df, path, checkpoint_path, [tables.DATE_PARTITION]),
                metrics_query,
            )

    def load_quarantine(self, bronze_df: DataFrame, run_id: str) -> None:
        """Append the new rows that fail a rule, independently of the clean load's progress."""
        await_all_or_stop(self._start_quarantine(bronze_df, run_id))

    def write_report(self, run_id: str) -> DataFrame:
        """Overwrite the data quality report, computed over the entire clean table."""
        report_df = quality.build_dq_report(self.clean(), run_id, CLEAN_TABLE)
        return tables.materialize(report_df, self.path("quality_report"))

    def clean(self) -> DataFrame:
        """Read the valid rows."""
        return tables.scan_if_present(self.spark, self.path(CLEAN_TABLE), schemas.CLEAN)

    def clean_stream(self) -> DataFrame:
        """Read the valid rows as a stream."""
        return tables.scan_stream(self.spark, self.path(CLEAN_TABLE), schemas.CLEAN)

    def quarantine(self) -> DataFrame:
        """Read the rows that failed a quality rule."""
        return tables.scan_if_present(
            self.spark, self.path("quarantine"), schemas.QUARANTINE
        )

    def rule_counts(self) -> DataFrame:
        """Read the pass and fail counts per run, batch and rule."""
        return tables.scan_if_present(
            self.spark, self.path("rule_counts"), schemas.RULE_COUNTS
        )

    @property
    def _marker(self) -> str:
        return f"{self.root}/{_BUILDING}{self.generation:06d}"

    def _start_quarantine(self, bronze_df: DataFrame, run_id: str) -> StreamingQuery:
        invalid_df = quality.quarantine(
            with_run_id(parse_bronze(bronze_df), run_id), self.rules
        )
        return append_stream(
            invalid_df, self.path("quarantine"), self.path("progress/quarantine")
        )

    def _start_rule_counts(self, parsed_df: DataFrame, run_id: str) -> StreamingQuery:
        """Start a separately checkpointed metrics query. A replayed batch overwrites its counts."""

        def write_metrics(batch_df: DataFrame, batch_id: int) -> None:
            metrics_df = with_run_id(
                quality.compute_expectation_metrics(batch_df, self.rules), run_id
            )
            batch_metrics_df = metrics_df.withColumn("batch_id", F.lit(batch_id))
            tables.replace_partitions(
                batch_metrics_df, self.path("rule_counts"), "batch_id"
            )

        return for_each_batch(
            parsed_df, write_metrics, self.path("progress/rule_counts")
        )
