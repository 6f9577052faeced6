"""Column expressions for parsing numeric report fields, currency rounding and safe division."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, when

THOUSAND = 1e3
MILLION = 1e6
BILLION = 1e9

DECIMAL_PATTERN = r"^ *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
INTEGER = r"^ *[+-]?[0-9]+ *\z"


def read_decimal(text: Column) -> Column:
    """Parse a padded decimal as a finite double, or null if invalid. A plain cast would accept ``NaN`` or ``1d``."""
    number = text.try_cast("double")
    return when(
        text.rlike(DECIMAL_PATTERN) & (F.abs(number) <= sys.float_info.max), number
    )


def read_integer(text: Column) -> Column:
    """Parse a padded 32-bit integer with no decimal point or exponent. Returns null if invalid."""
    return when(text.rlike(INTEGER), text.try_cast("int"))


def read_rounded_integer(text: Column) -> Column:
    """Parse a decimal such as ``3.0`` as an integer, rounding half away from zero. Returns null on 32-bit overflow."""
    return F.round(read_decimal(text)).try_cast("int")


def round_to_cents(amount: Column | str) -> Column:
    return F.round(amount, 2)


def whole_dollars(amount: Column | str) -> Column:
    """Round to cents, then to dollars, so floating-point summation order cannot change how a half dollar rounds."""
    return F.round(round_to_cents(amount), 0)


def variation(value: Column | str, baseline: Column | str) -> Column:
    """Return the relative change from ``baseline``, or null if the baseline is null or 0."""
    return try_divide(value, baseline) - 1


def percent_change(value: Column | str, baseline: Column | str) -> Column:
    return variation(value, baseline) * 100
