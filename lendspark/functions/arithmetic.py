"""Ratios, means and rounding that avoid floating-point rounding errors.

With doubles, 23 / 80 * 100 evaluates to just below 28.75 and rounds to 28.7. Financial reports must
show 28.8, so rounded values use decimal arithmetic. Division by zero always returns null.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(15,2)"
MONEY_TOTAL = "decimal(38,2)"


def rounded_ratio(
    numerator: Column,
    denominator: Column | int,
    places: int,
    *,
    half_even: bool = False
) -> Column:
    """Divide two integers or amounts, returning a decimal rounded exactly to at most 3 places.

    Ties round away from zero, or to the even digit with `half_even`. Decimal division rounds its
    own result, which could create a false tie. To avoid double rounding, the quotient is first
    truncated to `places` + 1 decimal places, which makes the division exact.
    """
    divisor = F.lit(denominator)
    remainder = F.try_mod(numerator, divisor * Decimal(1).scaleb(-places - 1))
    quotient = F.try_divide(numerator - remainder, divisor)
    if not half_even:
        return F.round(quotient, places)
    return F.when(remainder == 0, F.bround(quotient, places)).otherwise(
        F.round(quotient, places)
    )


def rounded_percent(part: Column, whole: Column, places: int = 1) -> Column:
    """Return `part` as a percentage of `whole`, rounded exactly and cast to double."""
    return rounded_ratio(part * Decimal(100), whole, places).cast("double")


def percent(part: Column, whole: Column) -> Column:
    """Return `part` as an unrounded percentage of `whole`."""
    return F.try_divide((part * 100).cast("double"), whole.cast("double"))


def rounded_mean(column: Column | str, places: int) -> Column:
    """Aggregate the non-null values into an exactly rounded mean."""
    return rounded_ratio(F.sum(column), F.count(column), places)


def mean_from_total(total: Column, count: Column) -> Column:
    """Divide a total with two decimal places by a count, returning a double.

    Scaling to whole hundredths means only one rounding step, so equal means give equal doubles.
    """
    return F.try_divide((total * 100).cast("double"), count * 100)


def decimal_mean(column: Column | str) -> Column:
    """Aggregate values with two decimal places into an unrounded mean, independent of row order."""
    return mean_from_total(F.sum(column), F.count(column))


def money_sum(column: Column | str) -> Column:
    """Aggregate monetary amounts into an exact sum, or null if there are no values."""
    return F.sum(column).cast(MONEY_TOTAL)


def coalesce_zero(column: Column | str) -> Column:
    """Replace null with a zero of the same type."""
    return F.coalesce(column, F.lit(0))


def to_wide_decimal(column: Column) -> Column:
    """Cast an integer to decimal to avoid bigint overflow in sums and products."""
    return column.cast("decimal(19,0)")


def clamp(
    value: Column, lower_bound: Column | float, upper_bound: Column | float
) -> Column:
    """Clamp a value to the given inclusive bounds."""
    return F.least(F.greatest(value, F.lit(lower_bound)), F.lit(upper_bound))
