"""Helpers for monthly periods, stored as ``YYYYMM`` strings that sort chronologically."""

import re
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    date_format,
    element_at,
    floor,
    lit,
    lpad,
    make_date,
    regexp_like,
    substring,
    when,
)

PERIOD_PATTERN = "(?!0000)[0-9]{4}(0[1-9]|1[0-2])"

# Month names displayed on the dashboard.
SPANISH_MONTHS = (
    "enero",
    "febrero",
    "marzo",
    "abril",
    "mayo",
    "junio",
    "julio",
    "agosto",
    "septiembre",
    "octubre",
    "noviembre",
    "diciembre",
)


def validate_period(period: str) -> str:
    """Return ``period`` unchanged, or raise ``ValueError`` if it is not a valid ``YYYYMM`` month."""
    if not re.fullmatch(PERIOD_PATTERN, period):
        raise ValueError(f"{period!r} is not a month written as YYYYMM")
    return period


def shift_period(period: str, months: int) -> str:
    year, month = divmod(_period_to_index(period) + months, 12)
    return f"{year:04d}{month + 1:02d}"


def get_previous_period_range(first: str, last: str) -> tuple[str, str]:
    """Return the inclusive bounds of the equal-length month range immediately before ``first`` to ``last``."""
    return shift_period(
        first, _period_to_index(first) - _period_to_index(last) - 1
    ), shift_period(first, -1)


def first_period_from(start: str | date) -> str:
    """Return the first period starting on or after a date. A period string is validated and returned unchanged."""
    return (
        shift_period(f"{start:%Y%m}", start.day > 1)
        if isinstance(start, date)
        else validate_period(start)
    )


def last_period_to(end: str | date) -> str:
    """Return the last period starting on or before a date. A period string is validated and returned unchanged."""
    return f"{end:%Y%m}" if isinstance(end, date) else validate_period(end)


def build_period_glob(periods: Collection[str] | None = None) -> str:
    """Build a glob fragment matching the given periods, or any period by default."""
    return "[0-9]" * 6 if periods is None else "{" + ",".join(periods) + "}"


def is_valid_period(period: Column | str) -> Column:
    return regexp_like(period, lit(rf"^{PERIOD_PATTERN}\z"))


def extract_year(period: Column | str) -> Column:
    return substring(period, 1, 4).try_cast("int")


def extract_month(period: Column | str) -> Column:
    return substring(period, 5, 2).try_cast("int")


def month_index(period: Column | str) -> Column:
    """Convert a period to months since year 0, so subtracting two indexes gives a difference in calendar months."""
    return extract_year(period) * 12 + extract_month(period) - 1


def month_start(period: Column | str) -> Column:
    """Return the first day of the month, or null if the period is invalid."""
    return when(
        is_valid_period(period),
        make_date(extract_year(period), extract_month(period), lit(1)),
    )


def month_index_to_date(index: Column) -> Column:
    """Convert a ``month_index`` to the first day of that month."""
    return make_date(floor(index / 12).cast("int"), index % 12 + 1, lit(1))


def date_to_period(day: Column | str) -> Column:
    return date_format(day, "yyyyMM")


def period_range_aggregates() -> list[Column]:
    """Return the ``first_period`` and ``last_period`` aggregate expressions.

    Periods are cast to integers because min/max on strings forces a sort-based aggregation in Spark.
    """
    period_int = col("periodo").cast("int")
    return [
        lpad(F.min(period_int), 6, "0").alias("first_period"),
        lpad(F.max(period_int), 6, "0").alias("last_period"),
    ]


def month_text(day: Column | str) -> Column:
    """A label such as ``septiembre de 2025``."""
    return concat(_month_name(day), lit(" de "), F.year(day).cast("string"))


def short_month_text(day: Column | str) -> Column:
    """Format a date as an abbreviated Spanish month label, such as ``sep 2025``."""
    return concat(
        substring(_month_name(day), 1, 3), lit(" "), F.year(day).cast("string")
    )


def _month_name(day: Column | str) -> Column:
    return element_at(lit(list(SPANISH_MONTHS)), F.month(day))


def _period_to_index(period: str) -> int:
    return int(period[:4]) * 12 + int(period[4:]) - 1
