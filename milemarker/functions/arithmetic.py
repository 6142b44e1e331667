"""Ratio and rounding expressions that are deterministic across runs and clusters."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from milemarker.functions.columns import ColumnOrName, as_column

RATE_PLACES = 4
MONEY_PLACES = 2

_EXACT_DECIMAL_TYPE = "decimal(28,2)"
_FLOAT_TOLERANCE_PLACES = 8


def total(value: ColumnOrName) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded ratio, or null when the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int = RATE_PLACES
) -> Column:
    """Divide counts or money, rounding half away from zero; null when the denominator is 0.

    Binary floats cannot represent ties such as 179.195 exactly, so the ratio is truncated to
    ``places + 1`` digits in decimal arithmetic and then rounded on the extra digit.
    """
    scale = 10 ** (places + 1)
    divisor = F.nullif(as_column(denominator).cast(_EXACT_DECIMAL_TYPE), F.lit(0))
    scaled_ratio = integer_divide(
        as_column(numerator).cast(_EXACT_DECIMAL_TYPE) * scale, divisor
    )
    return F.round(scaled_ratio, -1) / scale


def round_with_tolerance(value: ColumnOrName, places: int) -> Column:
    """Round a sum or mean, absorbing floating-point error so 0.12499999999 counts as 0.125."""
    return F.round(F.round(value, _FLOAT_TOLERANCE_PLACES), places)
