"""Number formatting for display labels, using half-even rounding of the exact value."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendspark.functions.bands import first_match

# Suffixes of abbreviated numbers, with their powers of ten.
MAGNITUDES = {"B": 9, "M": 6, "K": 3}


def format_compact_number(value: Column) -> Column:
    """Format an integer or amount as '1.2B', '3.4M', '5.6K' or, below a thousand, '789'."""

    def abbreviate(suffix: str, power: int) -> Column:
        scaled = F.bround(value * Decimal(1).scaleb(-power), 1)
        return F.concat(scaled.cast("string"), F.lit(suffix))

    # Precision 26 leaves room to shift the decimal point by nine places without losing digits.
    value = value.cast("decimal(26,2)")
    return first_match(
        (
            (value >= 10**power, abbreviate(suffix, power))
            for suffix, power in MAGNITUDES.items()
        ),
        F.bround(value, 0).cast("string"),
    )


def short_dollars(amount: Column) -> Column:
    """Format an amount as abbreviated dollars, e.g. '$1.2B'."""
    return F.concat(F.lit("$"), format_compact_number(amount))


def whole_dollars(amount: Column) -> Column:
    """Format an amount as whole dollars, e.g. '$1,234,567'."""
    return F.concat(F.lit("$"), F.format_number(F.bround(amount, 0), 0))
