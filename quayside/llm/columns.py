"""Column expressions shared across operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, lit, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark otherwise inlines an expression at every reference and, inside a lambda, re-evaluates it for each element.
    """
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def string_or_empty(col_name: str) -> Column:
    return coalesce(col(col_name).cast("string"), lit(""))
