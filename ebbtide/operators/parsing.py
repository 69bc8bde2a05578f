"""Parse raw log lines into typed rows. All transformations support both batch and streaming."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.columns import evaluate_once
from ebbtide.functions.dates import utc_date, parse_utc_timestamp
from ebbtide.functions.text import strict_long

# Log format: each line is "<domain> <page> <views> <unused>". Lines without a domain start with
# two double quotes, and the event time is the yyyyMMdd-HHmmss timestamp in the file path.
SEPARATOR = " "
FIELD_COUNT = 4
DOMAIN_FIELD = 0
VIEWS_FIELD = 2
SKIPPED_PREFIX = '""'
TIMESTAMP_PATTERN = r"projectviews-(\d{8}-\d{6})"


def drop_prefixed_lines(lines: DataFrame, prefix: str = SKIPPED_PREFIX) -> DataFrame:
    """Filter out lines that start with ``prefix``."""
    return lines.filter(~F.col("value").startswith(prefix))


def split_fields(
    lines: DataFrame, sep: str = SEPARATOR, fields: int = FIELD_COUNT
) -> DataFrame:
    """Add ``domain_code``, ``count_views`` and ``is_complete`` to every line.

    ``sep`` is a regular expression. Values are not trimmed, empty fields count as present, extra
    fields are ignored, and an unparseable view count becomes null.
    """
    parts = F.col("_parts")
    return evaluate_once(
        lines.withColumn("_parts", F.split("value", sep, fields)),
        domain_code=F.get(parts, DOMAIN_FIELD),
        count_views=strict_long(F.get(parts, VIEWS_FIELD)),
        is_complete=F.size(parts) == fields,
    ).drop("_parts")


def parse_lines(
    lines: DataFrame, sep: str = SEPARATOR, fields: int = FIELD_COUNT
) -> DataFrame:
    """Parse ``domain_code`` and ``count_views``, dropping lines with too few fields."""
    return split_fields(lines, sep, fields).filter("is_complete").drop("is_complete")


def extract_path_timestamp(pattern: str = TIMESTAMP_PATTERN) -> Column:
    """Extract the first timestamp string from ``source_path``, or an empty string if none matches."""
    return F.regexp_extract("source_path", pattern, 1)


def with_event_time_from_path(
    df: DataFrame, pattern: str = TIMESTAMP_PATTERN, fmt: str | None = None
) -> DataFrame:
    """Add ``event_timestamp`` and ``event_date`` from the first timestamp in ``source_path``.

    The first capture group of ``pattern`` is parsed as UTC. Pass its datetime pattern as ``fmt``
    if it is not ``yyyyMMdd-HHmmss``. Both columns are null if the timestamp is missing or invalid.
    """
    df = df.withColumn("_stamp", extract_path_timestamp(pattern))
    timestamp_str = F.when(F.col("_stamp") != "", F.col("_stamp"))
    if fmt is None:
        date_str = F.substring(timestamp_str, 1, 8)
        time_str = F.substring(timestamp_str, 10, 6)
        df = df.withColumns(
            {"_day": date_str.try_cast("int"), "_clock": time_str.try_cast("int")}
        )
        timestamp = parse_utc_timestamp(F.col("_day"), F.col("_clock"))
    else:
        timestamp = F.try_to_timestamp(
            F.concat(timestamp_str, F.lit("Z")), F.lit(f"{fmt}X")
        )
    timestamped_df = evaluate_once(df, event_timestamp=timestamp)
    return with_event_date(timestamped_df.drop("_stamp", "_day", "_clock"))


def with_event_date(df: DataFrame) -> DataFrame:
    """Add ``event_date``, the UTC date of ``event_timestamp``."""
    return df.withColumn("event_date", utc_date("event_timestamp"))


def new_run_id() -> str:
    """Generate a unique ID for an ingestion run."""
    return str(uuid.uuid4())


def with_run_id(df: DataFrame, run_id: str | None = None) -> DataFrame:
    """Add a constant ``run_id`` column, generating an ID if none is provided."""
    return df.withColumn("run_id", F.lit(run_id or new_run_id()))


def parse_bronze(bronze: DataFrame) -> DataFrame:
    """Parse bronze lines into typed rows without validating them."""
    return with_event_time_from_path(parse_lines(bronze)).select(
        "domain_code",
        "count_views",
        F.col("source_path").alias("file_path"),
        "ingested_at",
        "event_timestamp",
        "event_date",
    )
