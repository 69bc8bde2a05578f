"""General helpers for building column expressions."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Perform exact integer floor division. The divisor must be positive."""
    divisor = F.lit(divisor)
    return F.call_function("div", value - F.pmod(value, divisor), divisor)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(value), F.lit(0))


def ratio_or(
    numerator: Column | str, denominator: Column | str, default: float
) -> Column:
    """Divide two columns, returning ``default`` on null input or division by zero."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(default))


def explode_rows(rows: Iterable[Mapping[str, Any]]) -> Column:
    """Explode each input row into one row per mapping of column names to values."""
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
        for row in rows
    ]
    return F.inline(F.array(*structs))


def constant_array(values: Sequence[Any], element_type: str) -> Column:
    """Build an array literal that stays a single query plan node regardless of its length."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``; Spark skips subexpression elimination in lambdas."""
    return F.transform(F.array(value), body)[0]


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns and prevent downstream filters from recomputing them.

    Predicate pushdown inlines a projected expression into the filter once per reference. Spark
    cannot push such a filter below a generator, so one is used as an optimization barrier.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.withColumns(columns).select(
        *passthrough_cols, F.inline(F.array(F.struct(*columns)))
    )
