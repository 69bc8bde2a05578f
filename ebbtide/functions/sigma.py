"""Outlier thresholds for integer counts: the mean plus k sample standard deviations.

Doubles cannot distinguish a count at the cutoff from one just above it, and the result would
depend on row order. The comparison therefore uses exact decimal sums.
"""

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from ebbtide.functions.columns import floor_div

DEFAULT_SIGMAS = 3
_EXACT_DECIMAL_TYPE = "decimal(38,0)"
_LONG_MAX = 2**63 - 1


def sigma_bound(value_col: str, sigmas: float = DEFAULT_SIGMAS) -> Column:
    """Aggregate counts into ``struct(cutoff double, limit bigint)``.

    A count exceeds the cutoff if and only if it is greater than ``limit``. With fewer than two
    counts, the cutoff is null and no count exceeds the limit.
    """
    return _bound(
        F.count(value_col),
        F.sum(value_col),
        F.sum(_exact_square(F.col(value_col))),
        sigmas,
    )


def with_sigma_bound(
    df: DataFrame,
    output_col: str,
    value: Column,
    window: WindowSpec,
    sigmas: float = DEFAULT_SIGMAS,
) -> DataFrame:
    """Add the :func:`sigma_bound` struct, computed over each row's window."""
    aggs = {
        "_count": F.count(value),
        "_total": F.sum(value),
        "_squares": F.sum(_exact_square(value)),
    }
    windowed_df = df.withColumns({name: agg.over(window) for name, agg in aggs.items()})
    return windowed_df.withColumn(output_col, _bound(*map(F.col, aggs), sigmas)).drop(
        *aggs
    )


def array_sigma_bound(values: Column, sigmas: float = DEFAULT_SIGMAS) -> Column:
    """Compute the :func:`sigma_bound` struct over the elements of an array."""

    def make_accumulator(total: Column, sum_squares: Column) -> Column:
        return F.struct(
            total.cast("long").alias("total"),
            sum_squares.cast(_EXACT_DECIMAL_TYPE).alias("squares"),
        )

    return F.aggregate(
        values,
        make_accumulator(F.lit(0), F.lit(0)),
        lambda acc, value: make_accumulator(
            acc.total + value, acc.squares + _exact_square(value)
        ),
        lambda acc: _bound(F.size(values), acc.total, acc.squares, sigmas),
    )


def _exact_product(*factors: Column | int) -> Column:
    """Multiply as exact decimals, returning null if the product overflows 38 digits."""
    return reduce(
        F.try_multiply, (F.lit(factor).cast(_EXACT_DECIMAL_TYPE) for factor in factors)
    )


def _exact_square(value: Column) -> Column:
    return _exact_product(value, value)


def _bound(count: Column, total: Column, sum_squares: Column, sigmas: float) -> Column:
    n = F.when(count > 1, count)
    # Shifting by the floor of the mean keeps the sums small and avoids catastrophic cancellation.
    mean_floor = floor_div(total, n)
    remainder = F.pmod(total, n)
    shifted_squares = sum_squares - _exact_product(
        mean_floor, total.cast(_EXACT_DECIMAL_TYPE) + remainder
    )
    offset = remainder / n + sigmas * F.sqrt(
        (shifted_squares.cast("double") - remainder * (remainder / n)) / (n - 1)
    )

    # Rounding error can only misclassify the integer nearest the cutoff, so test it exactly.
    # Fall back to doubles only if the products overflow 38 digits.
    rounded_offset = F.rint(offset).cast(_EXACT_DECIMAL_TYPE)
    scaled_deviation = _exact_product(n, rounded_offset) - remainder
    sigmas_squared = Fraction(str(sigmas)) ** 2
    exceeds_cutoff = (scaled_deviation > 0) & (
        _exact_product(
            scaled_deviation, scaled_deviation, n - 1, sigmas_squared.denominator
        )
        > _exact_product(
            sigmas_squared.numerator,
            n,
            _exact_product(n, shifted_squares) - _exact_square(remainder),
        )
    )
    limit = (
        mean_floor
        + rounded_offset
        - F.coalesce(exceeds_cutoff, F.rint(offset) > offset).cast("int")
    )
    return F.struct(
        (mean_floor + offset).alias("cutoff"),
        F.least(limit, F.lit(_LONG_MAX)).cast("long").alias("limit"),
    )
