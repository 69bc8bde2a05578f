"""Data quality validation, quarantining and metrics, driven by a shared set of rules."""

import datetime as dt
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.columns import explode_rows, evaluate_once, sum_or_zero
from ebbtide.operators import parsing
from ebbtide.operators.ordering import GlobalOrder
from ebbtide.operators.spreading import spread

# A valid code fully matches [a-z]+(\.[a-z]+)*. Unlike $, \z rejects a trailing newline, and
# possessive quantifiers prevent a stack overflow on very long codes.
DOMAIN_PATTERN = r"\A[a-z]++(?:\.[a-z]++)*+\z"


@dataclass(frozen=True)
class Rule:
    """A SQL ``condition`` that valid rows must satisfy, and the ``reason`` reported on failure."""

    name: str
    reason: str
    condition: str

    @property
    def holds(self) -> Column:
        """The condition as a boolean column, which is null when the result is unknown."""
        return F.expr(self.condition)


# Ordered by precedence: a row that fails several rules gets the reason of the first.
RULES = (
    Rule("not_null_domain", "null_domain", "domain_code IS NOT NULL"),
    Rule("valid_domain", "invalid_domain", f"domain_code RLIKE r'{DOMAIN_PATTERN}'"),
    Rule("positive_views", "negative_views", "count_views >= 0"),
    Rule("not_null_timestamp", "null_timestamp", "event_timestamp IS NOT NULL"),
)

# Possible routes for a raw line, in order of precedence. Splitting never yields a null domain.
LINE_ROUTES = (
    "dropped_prefix",
    "malformed_line",
    "invalid_domain",
    "negative_views",
    "null_timestamp",
    "null_views",
    "clean",
)


def is_valid(rules: Sequence[Rule] = RULES) -> Column:
    """Return a predicate that is true when a row passes every rule."""
    return reduce(operator.and_, (rule.holds for rule in rules))


def _first_failure_reason(rules: Sequence[Rule]) -> Column:
    return F.coalesce(*(F.when(~rule.holds, rule.reason) for rule in rules))


def filter_valid_rows(df: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the rows that pass every rule."""
    return df.filter(is_valid(rules))


def with_failure_reason(df: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``dq_reason`` from the first rule that evaluates to false, or null if none does."""
    return df.withColumn("dq_reason", _first_failure_reason(rules))


def quarantine(df: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the rows that fail a rule, with their ``dq_reason``.

    A rule that evaluates to null is not a failure, so a row whose only issue is a null view count
    is neither valid nor quarantined. :func:`get_rejected_lines` does include these rows.
    """
    return with_failure_reason(df, rules).filter(F.col("dq_reason").isNotNull())


def route_rows(df: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``dq_reason`` and ``route`` (clean, quarantine or neither) to each parsed row."""
    route = (
        F.when(F.col("dq_reason").isNotNull(), "quarantine")
        .when(is_valid(rules), "clean")
        .otherwise("neither")
    )
    return with_failure_reason(df, rules).withColumn("route", route)


def route_lines(lines: DataFrame) -> DataFrame:
    """Parse raw lines without dropping any, and assign a ``route`` from :data:`LINE_ROUTES`."""
    route = F.coalesce(
        F.when(F.col("value").startswith(parsing.SKIPPED_PREFIX), "dropped_prefix"),
        F.when(~F.col("is_complete"), "malformed_line"),
        _first_failure_reason(RULES),
        F.when(F.col("count_views").isNull(), "null_views").otherwise("clean"),
    )
    return evaluate_once(
        parsing.with_event_time_from_path(parsing.split_fields(lines)), route=route
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return rejected lines with their raw text and reason, excluding intentionally skipped ones."""
    return (
        route_lines(lines)
        .filter(~F.col("route").isin("clean", "dropped_prefix"))
        .select("value", "source_path", F.col("route").alias("dq_reason"))
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """For each file, count lines by route and sum the views of clean lines."""
    route = F.col("route")
    return (
        route_lines(lines)
        .groupBy("source_path")
        .agg(
            F.count("*").alias("line_count"),
            *(F.count_if(route == name).alias(name) for name in LINE_ROUTES),
            sum_or_zero(F.when(route == "clean", F.col("count_views"))).alias(
                "clean_views"
            ),
        )
    )


def rule_count_aggs(rules: Sequence[Rule] = RULES) -> list[Column]:
    """Return aggregate expressions for ``row_count`` and each rule's pass count, named by rule."""
    return [
        F.count("*").alias("row_count"),
        *(F.count_if(rule.holds).alias(rule.name) for rule in rules),
    ]


def compute_expectation_metrics(
    df: DataFrame, rules: Sequence[Rule] = RULES, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``passed`` and ``failed`` rows per ``rule`` and group. Null results count as failed."""
    rule_metrics = explode_rows(
        {
            "rule": rule.name,
            "passed": F.col(rule.name),
            "failed": F.col("row_count") - F.col(rule.name),
        }
        for rule in rules
    )
    return df.groupBy(*by).agg(*rule_count_aggs(rules)).select(*by, rule_metrics)


def row_count(df: DataFrame) -> DataFrame:
    """Return a single-row DataFrame with the input's ``row_count``."""
    return df.agg(F.count("*").alias("row_count"))


def key_uniqueness(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row comparing the row count with the distinct key count, including null keys.

    Keys are expected to be nearly unique, so map-side aggregation would hold a whole input split
    in memory without reducing the shuffle. The input is read twice, so pass a materialized table.
    """
    return (
        spread(df.select(*keys), keys)
        .groupBy(*keys)
        .agg(F.count("*").alias("_copies"))
        .agg(
            sum_or_zero("_copies").alias("row_count"),
            F.count("*").alias("distinct_keys"),
        )
        .withColumn("is_unique", F.col("row_count") == F.col("distinct_keys"))
    )


def build_dq_report(
    valid_df: DataFrame,
    run_id: str,
    table_name: str,
    executed_at: dt.datetime | None = None,
    min_rows: int = 1,
) -> DataFrame:
    """Build a single-row report of the valid row count, as both columns and JSON."""
    executed_at = (executed_at or dt.datetime.now(dt.UTC)).astimezone(dt.UTC)
    run_id_col = F.lit(run_id).alias("run_id")
    total_col = F.col("row_count").alias("total_valid_rows")
    report_struct = F.struct(
        run_id_col,
        total_col,
        F.lit(f"{executed_at:%Y-%m-%dT%H:%M:%S.%f}Z").alias("execution_timestamp"),
        F.lit(table_name).alias("table_name"),
    )
    return row_count(valid_df).select(
        F.to_json(report_struct).alias("dq_report_json"),
        run_id_col,
        F.lit(executed_at).alias("execution_timestamp"),
        total_col,
        (F.col("row_count") >= min_rows).alias("enough_rows"),
    )


def build_run_history(df: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Count files, rows and valid rows per ingestion run, with a running total of valid rows."""
    file_stats = df.groupBy("run_id", "file_path").agg(
        F.min("ingested_at").alias("started_at"),
        F.count("*").alias("row_count"),
        F.count_if(is_valid(rules)).alias("valid_rows"),
    )
    run_stats = file_stats.groupBy("run_id").agg(
        F.min("started_at").alias("started_at"),
        F.count("*").alias("file_count"),
        F.sum("row_count").alias("row_count"),
        F.sum("valid_rows").alias("valid_rows"),
    )
    run_order = GlobalOrder.by_value(
        run_stats.withColumn("_started", F.unix_micros("started_at")),
        "_started",
        ties=["run_id"],
    )
    return run_order.accumulate(["valid_rows"]).select(
        *run_stats.columns,
        (F.col("valid_rows") / F.col("row_count")).alias("valid_share"),
        F.col("running_valid_rows").alias("total_valid_rows"),
    )
