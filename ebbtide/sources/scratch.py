"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A written table outlives the executors that computed it, gives every reader the same rows, and
tells the planner its true size.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from ebbtide.functions.columns import sum_or_zero
from ebbtide.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_FIELD = 8

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, also configuring it for MLlib if unset.

    The setting is optional only in local mode, where all tasks share one disk.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = f"file:{tempfile.mkdtemp(prefix='ebbtide-')}"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch directory path without creating it."""
    return (
        f"{_scope.get() or ensure_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's scratch tables to a temporary directory that is deleted on success.

    DataFrames that read those tables must not be used after the block exits.
    """
    parent_dir = _scope.get() or ensure_checkpoint_dir(spark)
    with files.working_folder(spark, parent_dir, "scope") as scope_dir:
        token = _scope.set(scope_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to scratch storage and read it back to truncate its lineage."""
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_aggregate(
    df: DataFrame, agg_expr: Column
) -> tuple[DataFrame, Any]:
    """Materialize a DataFrame with :func:`stored` and return it with the value of ``agg_expr``.

    An ``Observation`` would avoid the extra scan, but it blocks indefinitely if an overloaded
    listener bus drops its event.
    """
    materialized_df = stored(df)
    return materialized_df, materialized_df.agg(agg_expr).first()[0]


def broadcast_if_small(
    lookup_df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Prepare the lookup side of a join whose other side may have skewed keys.

    The lookup is materialized, then broadcast if its estimated size is at most ``max_bytes``.
    A larger lookup is shuffled, and adaptive query execution (AQE) splits the skewed partitions.
    AQE skips this optimization if either side of the join ends in an aggregate.
    """
    row_bytes = sum(
        (_estimate_field_bytes(field) for field in lookup_df.schema),
        F.lit(_BYTES_PER_FIELD),
    )
    materialized_df, estimated_bytes = materialize_with_aggregate(
        lookup_df, sum_or_zero(row_bytes)
    )
    return (
        F.broadcast(materialized_df)
        if estimated_bytes <= max_bytes
        else materialized_df
    )


def _estimate_field_bytes(field: StructField) -> Column:
    if not isinstance(field.dataType, AtomicType):
        raise TypeError(f"cannot measure the nested column {field.name}")
    if isinstance(field.dataType, StringType | BinaryType):
        return F.coalesce(F.octet_length(field.name), F.lit(0)) + _BYTES_PER_FIELD
    return F.lit(_BYTES_PER_FIELD)
