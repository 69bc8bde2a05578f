"""Expressions for parsing values from log text and file paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"\A[+-]?[0-9]+\z"


def strict_long(text: Column) -> Column:
    """Parse an optionally signed ASCII integer as a long, or null if malformed or out of range.

    A plain cast would also accept whitespace and control characters around the digits.
    """
    return F.when(text.rlike(_INTEGER), text.try_cast("long"))


def percent_decode(path: Column) -> Column:
    """Decode a percent-encoded URI path, preserving literal plus signs."""
    decoded = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.when(path.contains("%"), decoded).otherwise(path)
