"""Shared test data builders, assertions and brute-force reference metrics."""

import datetime as dt
import math
import re
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql.types import StructType

from ebbtide.sources import schemas
from ebbtide.sources.tables import create_small_df

# Session settings that differ as much as is reasonable from the package defaults.
NON_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "America/Los_Angeles",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.shuffle.partitions": "3",
}


def day(number):
    """Return the date for a day number, where day 1 is Wednesday 2025-01-01."""
    return dt.date(2024, 12, 31) + dt.timedelta(number)


def utc(iso_timestamp):
    return dt.datetime.fromisoformat(iso_timestamp).replace(tzinfo=dt.UTC)


def table(spark, records, schema):
    names = StructType.fromDDL(schema).names
    return create_small_df(
        spark, [dict(zip(names, row, strict=True)) for row in records], schema
    )


def make_daily_rows(views_by_domain):
    """Build daily rows from per-domain view counts starting on day 1. None marks a missing day."""
    return [
        (domain, day(day_number), views)
        for domain, series in views_by_domain.items()
        for day_number, views in enumerate(series, start=1)
        if views is not None
    ]


def make_daily_df(spark, views_by_domain):
    return table(spark, make_daily_rows(views_by_domain), schemas.DAILY)


def random_histories(rng, domains):
    """Generate view series of varying length and start day, with dips and occasional gaps."""
    views = [None, 0, 3, 4, 30, *[10] * 25]
    return {
        f"d{n}": [None] * rng.randrange(20) + rng.choices(views, k=rng.randrange(1, 40))
        for n in range(domains)
    }


def random_arrivals(rng, domains):
    """Generate daily rows before, within and after the date ranges of ``random_histories``."""
    return [
        (
            f"d{rng.randrange(domains)}",
            day(rng.randrange(-5, 65)),
            rng.choice([0, 10, 200]),
        )
        for _ in range(domains)
    ]


def rows(df, *columns):
    """Collect all rows as sorted tuples, with timestamps in UTC."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    return _sorted(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def _sorted(records):
    def normalize(value):
        return value.replace(tzinfo=dt.UTC) if _is_naive(value) else value

    def sort_key(value):
        if value is None or (isinstance(value, float) and math.isnan(value)):
            return (value is None, -1, 0)
        return (False, 0, float(f"{value:.9g}") if isinstance(value, float) else value)

    return sorted(
        (tuple(map(normalize, row)) for row in records),
        key=lambda row: list(map(sort_key, row)),
    )


def _is_naive(value):
    return isinstance(value, dt.datetime) and value.tzinfo is None


def assert_same_rows(actual, expected):
    def values_match(left, right):
        if isinstance(left, float) and right is not None:
            both_nan = math.isnan(left) and math.isnan(right)
            return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    actual = _sorted(actual)
    expected = _sorted(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected, strict=True):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def run_sql(sql, data_dir):
    """Run DuckDB SQL against the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in schemas.INPUTS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(df, sql, data_dir):
    columns, expected = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_same_rows(rows(df), expected)


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def get_physical_plan(df):
    """Return the physical plan as text. After an action, return only the final adaptive plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


def count_shuffles(df):
    return len(re.findall(r"\bExchange ", get_physical_plan(df)))


def write_landing_file(landing_dir, name, *lines):
    path = Path(landing_dir, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def list_data_files(table_dir):
    """Return a table's Parquet files. Every write uses new names, so equal sets mean no rewrite."""
    return {
        str(path.relative_to(table_dir)) for path in Path(table_dir).rglob("*.parquet")
    }


def brute_force_auc(predictions):
    """Compute ROC-AUC of (score, churn) pairs by comparing every positive with every negative."""
    positives = [score for score, churn in predictions if churn]
    negatives = [score for score, churn in predictions if not churn]
    concordant = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return (
        concordant / (len(positives) * len(negatives))
        if positives and negatives
        else None
    )


def brute_force_average_precision(predictions):
    """Compute average precision of (score, churn) pairs, thresholding at each positive's score."""
    precisions = [
        sum(churn for score, churn in predictions if score >= threshold)
        / sum(1 for score, _ in predictions if score >= threshold)
        for threshold, is_churn in predictions
        if is_churn
    ]
    return sum(precisions) / len(precisions) if precisions else None
