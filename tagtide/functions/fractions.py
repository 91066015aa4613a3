"""Exact comparison of fractions whose numerators and denominators exceed double precision."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGIT_BASE = 10**18


def to_wide_decimal(number: Column) -> Column:
    """Cast an integer to a 38-digit decimal so that a product of two counts can't overflow."""
    return number.cast("decimal(38,0)")


def fraction_sort_key(numerator: Column, denominator: Column) -> Column:
    """Return an exact sort key for the non-negative fraction ``numerator / denominator``.

    The key holds the integer part and two fractional digits in base 10^18. Unequal fractions with
    denominators below that base differ by more than 10^-36, so keys match exactly when fractions do.
    """
    numerator = to_wide_decimal(numerator)
    denominator = to_wide_decimal(denominator)
    remainder = numerator % denominator
    first_dividend = remainder * DIGIT_BASE
    second_dividend = first_dividend % denominator * DIGIT_BASE
    return F.struct(
        ((numerator - remainder) / denominator).alias("whole"),
        F.call_function("div", first_dividend, denominator).alias("first_digit"),
        F.call_function("div", second_dividend, denominator).alias("second_digit"),
    )
