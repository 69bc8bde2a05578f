"""Global ranks and running sums without a single-partition bottleneck.

A window's sort parallelism is limited by its number of partitions. This module range-partitions
the sort order into contiguous slices instead. Each slice is a separate window partition and starts
with a header row containing the offsets, totals and lead values from the other slices.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbtide.functions.columns import constant_array
from ebbtide.sources.scratch import materialize_with_aggregate

SLICES_PER_TASK = 32
MAX_SLICES = 2**15
SAMPLES_PER_SLICE = 4


@dataclass(frozen=True)
class GlobalOrder:
    """A total ordering of rows within each group. Create one with ``by_value`` or ``shuffled``.

    Slice assignment is derived from a row's own values, so it is deterministic across task
    retries and results do not depend on the input partitioning.
    """

    rows: DataFrame
    column: str
    ties: Sequence[str] = ()
    by: Sequence[str] = ()
    descending: bool = False

    @classmethod
    def by_value(
        cls,
        df: DataFrame,
        column: str,
        ties: Sequence[str] = (),
        by: Sequence[str] = (),
        descending: bool = False,
    ) -> Self:
        """Order by a non-null numeric or string column, using ``ties`` as tie-breakers.

        Equal values share a slice, so aggregate duplicates first to avoid skew. The input is
        eagerly materialized once, and a bounded sample determines the slice boundaries.
        """
        stored_df, row_count = materialize_with_aggregate(df, F.count("*"))
        sliced_df = with_slice(
            stored_df, column, _sample_slice_boundaries(stored_df, column, row_count)
        )
        return cls(sliced_df, column, ties, by, descending)

    @classmethod
    def shuffled(
        cls, df: DataFrame, key_cols: Sequence[str], seed: int, by: Sequence[str] = ()
    ) -> Self:
        """Create a pseudorandom order determined only by ``seed`` and each row's unique key."""
        slice_bits = (_get_slice_count(df.sparkSession) - 1).bit_length()
        hashed_df = df.withColumn("_draw", F.xxhash64(F.lit(seed), *key_cols))
        sliced_df = hashed_df.withColumn(
            "_slice", F.shiftright("_draw", 64 - slice_bits)
        )
        return cls(sliced_df, "_draw", key_cols, by)

    def accumulate(self, sums: Sequence[str], peek: Sequence[str] = ()) -> DataFrame:
        """Add running sums, totals and lead values within each group.

        Each column in ``sums`` adds ``running_<name>`` (including the current row) and
        ``total_<name>``. Each column in ``peek`` adds ``next_<name>``, its value in the next
        row; this requires an ordering without ties and a non-null column.
        """
        slice_window = Window.partitionBy("_slice", *self.by).orderBy(
            F.desc("_is_header"), self._directed(self.column), *self.ties
        )
        running_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        window_cols = {}
        for name in sums:
            window_cols[f"running_{name}"] = F.sum(name).over(running_window)
            window_cols[f"total_{name}"] = F.first(f"total_{name}").over(running_window)
        for name in peek:
            next_slice_value = F.first(f"next_{name}").over(running_window)
            window_cols[f"next_{name}"] = F.coalesce(
                F.lead(name).over(slice_window), next_slice_value
            )
        return (
            self.rows.withColumn("_is_header", F.lit(False))
            .unionByName(self._headers(sums, peek), allowMissingColumns=True)
            .withColumns(window_cols)
            .filter(~F.col("_is_header"))
            .drop("_is_header", "_slice", "_draw")
        )

    def numbered(self, output_col: str) -> DataFrame:
        """Add a zero-based row number within each group."""
        return (
            replace(self, rows=self.rows.withColumn("_one", F.lit(1)))
            .accumulate(["_one"])
            .withColumn(output_col, F.col("running__one") - 1)
            .drop("_one", "running__one", "total__one")
        )

    def _directed(self, name: str) -> Column:
        return F.desc(name) if self.descending else F.asc(name)

    def _headers(self, sums: Sequence[str], peek: Sequence[str]) -> DataFrame:
        """Build one header row per slice, so these windows span at most ``MAX_SLICES`` rows."""
        first_by = F.max_by if self.descending else F.min_by
        slice_stats_df = self.rows.groupBy(*self.by, "_slice").agg(
            *(F.sum(name).alias(f"sum_{name}") for name in sums),
            *(first_by(name, self.column).alias(f"first_{name}") for name in peek),
        )
        group_window = Window.partitionBy(*self.by).orderBy(self._directed("_slice"))
        preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
        full_window = group_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return slice_stats_df.select(
            *self.by,
            "_slice",
            F.lit(True).alias("_is_header"),
            *(F.sum(f"sum_{name}").over(preceding_window).alias(name) for name in sums),
            *(
                F.sum(f"sum_{name}").over(full_window).alias(f"total_{name}")
                for name in sums
            ),
            *(
                F.lead(f"first_{name}").over(group_window).alias(f"next_{name}")
                for name in peek
            ),
        )


def sort_report(df: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    """Sort a report for display."""
    return df.orderBy(*by)


def preview(df: DataFrame, by: Sequence[Column | str], n: int = 10) -> DataFrame:
    """Return the first ``n`` rows. A sort order is required to keep the preview deterministic."""
    return sort_report(df, by).limit(n)


def with_slice(df: DataFrame, column: str, boundaries: list) -> DataFrame:
    """Add ``_slice``, the number of boundaries at or below the row's value, using binary search."""
    boundary_array = constant_array(
        boundaries, df.schema[column].dataType.simpleString()
    )
    sliced_df = df.withColumn("_slice", F.lit(0))
    slice_id = F.col("_slice")
    for bit in reversed(range(len(boundaries).bit_length())):
        candidate_id = slice_id + 2**bit
        meets_boundary = F.get(boundary_array, candidate_id - 1) <= F.col(column)
        sliced_df = sliced_df.withColumn(
            "_slice", F.when(meets_boundary, candidate_id).otherwise(slice_id)
        )
    return sliced_df


def _get_slice_count(spark: SparkSession) -> int:
    """Return the slice count, using several per shuffle task to balance hash partitioning."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = max(num_partitions, spark.sparkContext.defaultParallelism)
    return min(SLICES_PER_TASK * num_tasks, MAX_SLICES)


def _sample_slice_boundaries(df: DataFrame, column: str, row_count: int) -> list:
    """Sample ascending boundaries that split ``row_count`` rows into roughly equal slices."""
    num_slices = _get_slice_count(df.sparkSession)
    fraction = min(1.0, SAMPLES_PER_SLICE * num_slices / max(row_count, 1))
    sample = sorted(
        value for (value,) in df.select(column).sample(fraction, seed=0).collect()
    )
    if not sample:
        return []
    return list(
        dict.fromkeys(
            sample[i * len(sample) // num_slices] for i in range(1, num_slices)
        )
    )
