"""Readers and writers for path-based Parquet tables."""

import datetime as dt
import posixpath
import re
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from ebbtide.concurrency import run_concurrently
from ebbtide.sources import files, schemas

Schema = StructType | str
DATE_PARTITION = "event_date"
# Apart from hidden entries, a table directory contains only data files or partition directories.
_VISIBLE = "[!_.]*"
_TABLE_ENTRY = re.compile(r"part-.*\.parquet|\w+=.*")


def _to_struct_type(schema: Schema) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    columns = [
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in _to_struct_type(schema)
    ]
    return spark.range(1).select(columns).limit(0)


def create_small_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: Schema
) -> DataFrame:
    """Create a DataFrame from a small number of summary rows."""
    schema = _to_struct_type(schema)
    if not rows:
        return create_empty_df(spark, schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named input table from ``data_dir``."""
    return scan_table(
        spark, posixpath.join(data_dir, f"{name}.parquet"), schemas.INPUTS[name]
    )


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named input table from ``data_dir`` as a stream."""
    return scan_stream(
        spark, posixpath.join(data_dir, f"{name}.parquet"), schemas.INPUTS[name]
    )


def scan_table(
    spark: SparkSession, path: str, schema: Schema | None = None
) -> DataFrame:
    """Read a table snapshot. With a schema, partition columns keep their declared position."""
    path = _resolve_read_path(spark, path)
    if schema is None:
        return spark.read.parquet(path)
    schema = _to_struct_type(schema)
    return spark.read.schema(schema).parquet(path).select(schema.names)


def scan_if_present(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a table snapshot, or return an empty DataFrame if the table does not exist yet."""
    if files.exists(spark, _resolve_read_path(spark, path)):
        return scan_table(spark, path, schema)
    return create_empty_df(spark, schema)


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that picks up all new files regardless of modification time.

    By default, Spark silently skips files over a week older than the newest one it has seen.
    This can drop late-arriving files that were moved or copied with their timestamps preserved.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def scan_stream(
    spark: SparkSession, path: str, schema: Schema, files_per_batch: int | None = None
) -> DataFrame:
    """Read the rows appended to a table as a stream."""
    if files.is_file(spark, path):
        # The file source requires a directory or glob, so express a single file as a glob.
        parent_dir, name = posixpath.split(path)
        path = posixpath.join(parent_dir, f"{{{name}}}")
    return (
        create_file_stream_reader(spark, files_per_batch).schema(schema).parquet(path)
    )


def list_partition_dates(spark: SparkSession, path: str) -> list[dt.date]:
    """List the dates that have a partition directory in a date-partitioned table."""
    names = files.list_matching_names(
        spark, _resolve_read_path(spark, path), f"{DATE_PARTITION}=*"
    )
    return [dt.date.fromisoformat(name.partition("=")[2]) for name in names]


def scan_dates(
    spark: SparkSession, path: str, schema: Schema, dates: Iterable[dt.date]
) -> DataFrame:
    """Read the given date partitions without listing files in other partitions."""
    schema, path = _to_struct_type(schema), _resolve_read_path(spark, path)
    existing_dates = sorted(set(dates).intersection(list_partition_dates(spark, path)))
    if not existing_dates:
        return create_empty_df(spark, schema)
    reader = spark.read.schema(schema).option("basePath", path)
    return reader.parquet(
        *(_partition_path(path, date) for date in existing_dates)
    ).select(schema.names)


def replace_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), rebalance: bool = True
) -> None:
    """Overwrite a table, keeping the existing data until the new version is fully written.

    The new version is written to a hidden sibling staging directory and swapped with the table,
    leaving the previous version in staging. ``df`` may read from the table it replaces.

    Rebalancing writes one file per small partition and splits skewed partitions across tasks.
    It adds a shuffle, which is unnecessary if all rows belong to one partition.
    """
    if partition_by and rebalance:
        df = df.hint("rebalance", *partition_by)
    spark, (staging_path, backup_path) = df.sparkSession, _siblings(path)
    complete_pending_swap(spark, path)
    _check_is_table(spark, path)
    _overwrite(df, staging_path, partition_by, "static")
    if files.exists(spark, path):
        files.rename(spark, path, backup_path)
        complete_pending_swap(spark, path)
    else:
        files.rename(spark, staging_path, path)


def complete_pending_swap(spark: SparkSession, path: str) -> None:
    """Complete any partially applied directory swap. Every table writer calls this first."""
    staging_path, backup_path = _siblings(path)
    if files.exists(spark, backup_path):
        if not files.exists(spark, path):
            files.rename(spark, staging_path, path)
        files.rename(spark, backup_path, staging_path)


def materialize(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a table and read it back."""
    replace_table(df, path, partition_by)
    return scan_table(df.sparkSession, path, df.schema)


def materialize_all(root: str, /, **tables: DataFrame) -> dict[str, DataFrame]:
    """Overwrite independent tables under ``root`` concurrently and read them back."""
    spark = next(iter(tables.values())).sparkSession
    write_tasks = [
        partial(materialize, df, f"{root}/{name}") for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, write_tasks), strict=True))


def replace_partitions(
    df: DataFrame, path: str, partition: str = DATE_PARTITION
) -> None:
    """Replace only the partitions present in ``df``, using dynamic partition overwrite."""
    complete_pending_swap(df.sparkSession, path)
    _overwrite(df.hint("rebalance", partition), path, [partition], "dynamic")


def truncate_date_partitions(
    spark: SparkSession, path: str, schema: Schema, dates: Iterable[dt.date]
) -> None:
    """Overwrite the given date partitions with empty ones."""
    empty_df = create_empty_df(spark, schema).drop(DATE_PARTITION)
    complete_pending_swap(spark, path)
    for date in dates:
        _overwrite(empty_df, _partition_path(path, date), (), "static")


def publish_table(df: DataFrame, path: str, merge_schema: bool = True) -> DataFrame:
    """Overwrite a table used by downstream consumers and read it back.

    With ``merge_schema``, new columns are appended and existing columns missing from ``df`` are
    filled with nulls, so that existing dashboards keep working.
    """
    spark = df.sparkSession
    complete_pending_swap(spark, path)
    if merge_schema and files.list_matching_names(spark, path, _VISIBLE):
        existing_schema_df = create_empty_df(spark, scan_table(spark, path).schema)
        df = existing_schema_df.unionByName(df, allowMissingColumns=True)
    return materialize(df, path)


def _partition_path(path: str, date: dt.date) -> str:
    return f"{path}/{DATE_PARTITION}={date.isoformat()}"


def _siblings(path: str) -> tuple[str, str]:
    """Return a table's staging path and the backup path of its old version during a swap."""
    parent_dir, name = posixpath.split(path.rstrip("/"))
    return posixpath.join(parent_dir, f".{name}.standby"), posixpath.join(
        parent_dir, f".{name}.outgoing"
    )


def _resolve_read_path(spark: SparkSession, path: str) -> str:
    """Return the table path, or its backup path if an interrupted swap left the table missing."""
    if files.exists(spark, path):
        return path
    _, backup_path = _siblings(path)
    return backup_path if files.exists(spark, backup_path) else path


def _check_is_table(spark: SparkSession, path: str) -> None:
    """Raise if the path contains non-table entries, to avoid overwriting unrelated data."""
    names = files.list_matching_names(spark, path, _VISIBLE)
    if unexpected_names := [name for name in names if not _TABLE_ENTRY.fullmatch(name)]:
        raise FileExistsError(
            f"{path} is not a Parquet table: it holds {unexpected_names[0]}"
        )


def _overwrite(
    df: DataFrame, path: str, partition_by: Sequence[str], overwrite_mode: str
) -> None:
    _check_is_table(df.sparkSession, path)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", overwrite_mode)
    writer.partitionBy(*partition_by).parquet(path)
