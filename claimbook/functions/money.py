"""Parse, round and format monetary amounts using exact decimal arithmetic."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    concat,
    format_number,
    lit,
    replace,
    signum,
    try_divide,
    when,
)

from claimbook.schemas import MONEY_TYPE

_SIMPLE_NUMBER = r"^-?[0-9]++\.?[0-9]*+\z"
_ANY_NUMBER = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def normalize_decimal_separator(amount: Column) -> Column:
    """Convert a stripped amount from Brazilian (``1.234,56``) to dot-decimal (``1234.56``) format.

    Strings with only digits, dots and minus signs, such as ``1.234``, are treated as normalized.
    """
    is_brazilian = amount.contains(",") | amount.rlike("[^0-9.-]")
    normalized = replace(replace(amount, lit(".")), lit(","), lit("."))
    return when(is_brazilian, normalized).otherwise(amount)


def to_money(number: Column) -> Column:
    """Parse a dot-decimal string to six decimal places; null if invalid or magnitude >= 10^18."""
    # Range-check extreme exponents as doubles, since a decimal cast would expand all their zeros.
    magnitude = F.abs(number.try_cast("double"))
    return (
        when(number.rlike(_SIMPLE_NUMBER), number)
        .when(~number.rlike(_ANY_NUMBER), None)
        .when(magnitude < 1e-7, "0")
        .when(magnitude < 1e19, number)
        .try_cast(MONEY_TYPE)
    )


def sum_or_zero(amount: Column | str) -> Column:
    return coalesce(F.sum(amount), lit(0))


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Divide as doubles, since decimal division keeps only six places; null for a zero divisor."""
    return try_divide(dividend.cast("double"), divisor.cast("double"))


def exceeds_mean(amount: Column, total: Column, count: Column) -> Column:
    """Return whether ``amount`` is strictly greater than ``total / count``, without dividing."""
    return amount * count > total


def rounded_mean(total: Column, count: Column) -> Column:
    """Round the exact mean half-even to two decimal places; null if ``count`` is 0."""
    return bround(_divide_for_rounding(total, count), 2)


def growth_percent(start: Column, end: Column) -> Column:
    """Round the exact percent growth half-up to two decimal places; null unless ``start`` > 0."""
    return F.round(_divide_for_rounding((end - start) * 100, start), 2)


def currency_text(amount: Column) -> Column:
    """Format an amount as ``R$ 1,234.50`` or ``R$ -1,234.50``, rounded half-even."""
    return concat(lit("R$ "), format_number(bround(amount, 2), 2))


def _divide_for_rounding(dividend: Column, divisor: Column) -> Column:
    """Return a three-decimal value that rounds to the same two decimals as the exact quotient.

    This avoids double rounding: Spark's division can round a value just below a tie up to the tie.
    The third decimal is 4, 5 or 6 when the remainder is below, at or above half the divisor.
    """
    scaled_dividend = F.abs(dividend) * 100
    divisor = when(divisor > 0, divisor)
    remainder = scaled_dividend % divisor
    rounding_digit = 5 + signum(remainder * 2 - divisor).cast("int")
    thousandths = (scaled_dividend - remainder) / divisor * 10 + rounding_digit
    return signum(dividend).cast("int") * thousandths * lit(Decimal("0.001"))
