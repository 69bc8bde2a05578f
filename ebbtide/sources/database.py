"""Parquet tables registered in a single database of the session catalog.

Tables are external and stored under the database location. This gives them the same overwrite
safety as path-based tables, and lets a session with an in-memory catalog recover their data.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ebbtide.sources import files, tables
from ebbtide.streaming.sinks import append_stream


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Database:
    """Catalog database ``name``, with its tables stored under ``location``."""

    spark: SparkSession
    name: str
    location: str

    @classmethod
    def open(cls, spark: SparkSession, name: str, location: str | None = None) -> Self:
        """Open a database, creating it if needed at ``location`` (default: the warehouse)."""
        location_clause = f"LOCATION {_quote_literal(location)}" if location else ""
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name)} {location_clause}"
        )
        return cls(
            spark, name, spark.catalog.getDatabase(_quote_identifier(name)).locationUri
        )

    def qualified(self, table: str) -> str:
        """Return the quoted, database-qualified table name."""
        return f"{_quote_identifier(self.name)}.{_quote_identifier(table)}"

    def has(self, table: str) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.qualified(table))

    def refresh(self, table: str) -> None:
        """Invalidate the session's cached data and file metadata for a table."""
        self.spark.catalog.refreshTable(self.qualified(table))

    def read(self, table: str) -> DataFrame:
        """Refresh a table and read its current contents."""
        self.refresh(table)
        return self.spark.table(self.qualified(table))

    def stream(self, table: str) -> DataFrame:
        """Read the rows appended to a table as a stream."""
        return tables.create_file_stream_reader(self.spark).table(self.qualified(table))

    def append(
        self, table: str, stream_df: DataFrame, partition_by: Sequence[str] = ()
    ) -> StreamingQuery:
        """Start a streaming append to a table, resuming from its checkpoint."""
        path = self._folder(table)
        checkpoint_path = f"{self.location}/_progress/{table}"
        self._register(table, stream_df.schema, partition_by)
        return append_stream(stream_df, path, checkpoint_path, partition_by)

    def replace(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite all rows of a table."""
        tables.replace_table(df, self._folder(table), partition_by)
        self._register(table, df.schema, partition_by)
        if partition_by:
            self.spark.sql(f"REPAIR TABLE {self.qualified(table)} SYNC PARTITIONS")

    def publish(self, table: str, df: DataFrame) -> None:
        """Overwrite a table with schema evolution: add new columns and null-fill missing ones."""
        self._register(table, tables.publish_table(df, self._folder(table)).schema)

    def _folder(self, table: str) -> str:
        """Return the table directory, raising if the table is registered at another location."""
        table_path = f"{self.location}/{table}"
        if self.has(table):
            metadata_df = self.spark.sql(
                f"DESCRIBE EXTENDED {self.qualified(table)} AS JSON"
            )
            registered_path = json.loads(metadata_df.first()[0]).get("location")
            if not registered_path or files.to_uri(
                self.spark, registered_path
            ) != files.to_uri(self.spark, table_path):
                raise FileExistsError(
                    f"{self.qualified(table)} exists, but not in {table_path}"
                )
        return table_path

    def _register(
        self, table: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> None:
        """Register a table in the catalog, or add any missing columns if it already exists."""
        qualified_name, schema = self.qualified(table), schema.toNullable()
        if not self.has(table):
            partition_columns = ", ".join(map(_quote_identifier, partition_by))
            partition_clause = (
                f"PARTITIONED BY ({partition_columns})" if partition_columns else ""
            )
            location_clause = f"LOCATION {_quote_literal(self._folder(table))}"
            self.spark.sql(
                f"CREATE TABLE {qualified_name} ({schema.toDDL()}) USING parquet {partition_clause} {location_clause}"
            )
            return
        existing_columns = self.read(table).columns
        if new_fields := [
            field for field in schema if field.name not in existing_columns
        ]:
            self.spark.sql(
                f"ALTER TABLE {qualified_name} ADD COLUMNS ({StructType(new_fields).toDDL()})"
            )
