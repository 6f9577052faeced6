"""Helpers for listing and filtering by monthly periods."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quayside.functions.periods import (
    validate_period,
    first_period_from,
    last_period_to,
)


def collect_periods(df: DataFrame) -> list[str]:
    """Return the sorted distinct months. They are few enough to collect, and as filter literals they enable pruning."""
    return sorted(row.periodo for row in df.select("periodo").distinct().collect())


def latest_period(df: DataFrame) -> Column:
    """Return the maximum ``periodo`` as a scalar subquery."""
    return df.agg(F.max("periodo")).scalar()


def filter_by_month_range(
    history: DataFrame, start_period: str, end_period: str
) -> DataFrame:
    """Filter to an inclusive range of months. Comparing ``periodo`` directly lets the scan prune all other months."""
    return history.filter(
        col("periodo").between(
            validate_period(start_period), validate_period(end_period)
        )
    )


def filter_by_date_range(
    history: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Filter to the months whose first day falls within the date range."""
    return filter_by_month_range(
        history, first_period_from(start_date), last_period_to(end_date)
    )
