"""Exact, mergeable moments of amounts: count, sum and sum of squares.

A floating-point standard deviation depends on row order, which matters when it is rounded to
cents or used as a threshold. These sums are exact, so results are independent of partitioning
and stored sums can be updated incrementally.

A squared amount exceeds Spark's 38-digit decimal precision. Each amount is therefore split into
whole millions and a remainder, and Spark sums their squares and their product. Python combines
these sums once per group, never per row.
"""

import sys
from collections.abc import Mapping
from decimal import Decimal
from fractions import Fraction
from math import isqrt, sqrt

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, call_function, count, lit, struct, when

from claimbook.functions.money import sum_or_zero

# Pickle this module by value so the package doesn't have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MILLION = 1_000_000
_HALF_CENT = _MILLION // 200
_SUM_TYPES = {
    "n": "bigint",
    "total": "decimal(38,6)",
    "millions_squared": "decimal(38,0)",
    "millions_by_rest": "decimal(38,6)",
    "rest_squared": "decimal(38,12)",
}
MOMENTS_TYPE = (
    f"struct<{', '.join(f'{name}: {dtype}' for name, dtype in _SUM_TYPES.items())}>"
)


def compute_moments(amount: Column) -> Column:
    """Compute the moments of a decimal column with a scale of at most six, ignoring nulls."""
    is_large = F.abs(amount) >= _MILLION
    millions = when(is_large, call_function("div", amount, lit(_MILLION)))
    remainder = (
        when(is_large, amount % _MILLION).otherwise(amount).cast("decimal(14,6)")
    )
    return struct(
        count(amount),
        sum_or_zero(amount),
        sum_or_zero(millions.cast("decimal(19,0)") * millions),
        sum_or_zero(millions * remainder),
        sum_or_zero(remainder * remainder),
    ).cast(MOMENTS_TYPE)


def merge_moments(moments: Column) -> Column:
    """Merge partial moments into a single aggregate."""
    return struct(*(F.sum(moments[name]) for name in _SUM_TYPES)).cast(MOMENTS_TYPE)


def rounded_stddev(moments: Column) -> Column:
    """Round the exact sample standard deviation half-even to two decimal places; 0 if n < 2."""

    @arrow_udf("decimal(38,2)")
    def compute_stddev(groups: pa.Array) -> pa.Array:
        return pa.array(
            map(_compute_rounded_stddev, groups.to_pylist()), pa.decimal128(38, 2)
        )

    return compute_stddev(moments)


def stddev_bounds(moments: Column, n_stddevs: float) -> Column:
    """Apply :func:`compute_stddev_bounds` to a column of moments."""

    @arrow_udf("deviation double, low decimal(38,6), high decimal(38,6)")
    def compute_bounds(groups: pa.Array) -> pa.Array:
        bound_type = pa.decimal128(38, 6)
        result_type = pa.struct(
            {"deviation": pa.float64(), "low": bound_type, "high": bound_type}
        )
        return pa.array(
            [compute_stddev_bounds(group, n_stddevs) for group in groups.to_pylist()],
            result_type,
        )

    return compute_bounds(moments)


def compute_stddev_bounds(moments: Mapping, n_stddevs: float) -> dict:
    """Return a non-empty group's sample standard ``deviation`` and its ``low``/``high`` bounds.

    The bounds are the smallest and largest amounts with six decimal places that are within
    ``n_stddevs`` standard deviations of the mean.
    """
    n = moments["n"]
    total = _to_scaled_int(moments["total"], 6)
    variance_num, variance_den = _variance(moments)
    # Scaling by n makes every distance from the mean an integer number of millionths.
    factor_num, factor_den = n_stddevs.as_integer_ratio()
    margin = isqrt(
        variance_num * (factor_num * n) ** 2 // (variance_den * factor_den**2)
    )
    return {
        "deviation": sqrt(variance_num / variance_den) / _MILLION,
        "low": Decimal(f"{-((margin - total) // n)}e-6"),
        "high": Decimal(f"{(total + margin) // n}e-6"),
    }


def _compute_rounded_stddev(moments: Mapping) -> Decimal:
    variance_num, variance_den = _variance(moments)
    squared_half_cents, remainder = divmod(variance_num, variance_den * _HALF_CENT**2)
    half_cents = isqrt(squared_half_cents)
    is_exact = remainder == 0 and half_cents**2 == squared_half_cents
    cents = round(Fraction(half_cents, 2)) if is_exact else (half_cents + 1) // 2
    return Decimal(f"{cents}e-2")


def _variance(moments: Mapping) -> tuple[int, int]:
    """Return the sample variance, in squared millionths, as a numerator and a denominator."""
    n = moments["n"]
    sum_of_squares = (
        _to_scaled_int(moments["millions_squared"], 12) * _MILLION**2
        + _to_scaled_int(moments["millions_by_rest"], 12) * 2 * _MILLION
        + _to_scaled_int(moments["rest_squared"], 12)
    )
    return n * sum_of_squares - _to_scaled_int(moments["total"], 6) ** 2, max(
        n * (n - 1), 1
    )


def _to_scaled_int(number: Decimal, scale: int) -> int:
    numerator, denominator = number.as_integer_ratio()
    return numerator * 10**scale // denominator
