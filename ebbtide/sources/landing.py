"""Readers for the landing directory, where text files arrive with one record per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.functions.text import percent_decode
from ebbtide.sources import files
from ebbtide.sources.tables import create_file_stream_reader


def read_text_stream(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from new files under ``landing_dir``, including subdirectories.

    Spark skips names that start with a dot or an underscore, so a producer can write under such
    a name and rename the file once it is complete.
    """
    return (
        create_file_stream_reader(spark, files_per_batch)
        .option("recursiveFileLookup", True)
        .text(landing_dir)
    )


def read_text(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Batch-read lines from all files under ``landing_dir``, including subdirectories."""
    return spark.read.option("recursiveFileLookup", True).text(landing_dir)


def add_lineage_columns(
    lines_df: DataFrame, landing_dir: str | None = None
) -> DataFrame:
    """Add ``source_path`` and ``ingested_at`` to lines read directly from a file source.

    If ``landing_dir`` is given, ``source_path`` is relative to it, so rows are unaffected by
    moving the directory or by a timestamp in its name.
    """
    path = F.col("_metadata.file_path")
    if landing_dir is not None:
        root_uri = files.to_uri(lines_df.sparkSession, landing_dir).rstrip("/") + "/"
        path = F.when(
            path.startswith(root_uri), F.substr(path, F.lit(len(root_uri) + 1))
        ).otherwise(path)
    return lines_df.withColumns(
        {"source_path": percent_decode(path), "ingested_at": F.current_timestamp()}
    )
