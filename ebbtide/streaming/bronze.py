"""Bronze table of unmodified raw lines with their source path and ingestion timestamp."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ebbtide.operators.parsing import drop_prefixed_lines
from ebbtide.sources import schemas, tables
from ebbtide.sources.landing import read_text_stream, add_lineage_columns
from ebbtide.streaming.sinks import append_stream, await_all_or_stop


def to_bronze_rows(landed_lines_df: DataFrame) -> DataFrame:
    """Convert landed lines to bronze rows, using ``landed_at`` as the ingestion timestamp."""
    return drop_prefixed_lines(landed_lines_df).withColumnRenamed(
        "landed_at", "ingested_at"
    )


@dataclass(frozen=True)
class BronzeTable:
    """Append-only table of raw lines, stored with its streaming checkpoint under ``root``."""

    spark: SparkSession
    root: str

    @property
    def path(self) -> str:
        """Path to the table's data directory."""
        return f"{self.root}/lines"

    def load(self, landing_dir: str, files_per_batch: int | None = None) -> None:
        """Incrementally ingest lines from unprocessed files under ``landing_dir``."""
        lines_df = add_lineage_columns(
            read_text_stream(self.spark, landing_dir, files_per_batch), landing_dir
        )
        await_all_or_stop(
            append_stream(
                drop_prefixed_lines(lines_df), self.path, f"{self.root}/progress"
            )
        )

    def read(self) -> DataFrame:
        """Read all ingested lines."""
        return tables.scan_if_present(self.spark, self.path, schemas.BRONZE)

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream. Multiple consumers are supported."""
        return tables.scan_stream(
            self.spark, self.path, schemas.BRONZE, files_per_batch
        )
