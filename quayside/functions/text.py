"""String matching and formatting helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    format_number,
    initcap,
    like,
    lit,
    regexp_extract_all,
    transform,
    translate,
    upper,
)


def contains_pattern(text: Column | str, pattern: str) -> Column:
    """Match a substring case-insensitively. ``_`` and ``%`` are LIKE wildcards; all other characters are literal."""
    return like(upper(text), upper(lit(build_like_pattern(pattern))))


def build_like_pattern(pattern: str) -> str:
    return f"%{_escape_backslashes(pattern)}%"


def starts_with_pattern(text: Column | str, prefix: str) -> Column:
    """Match a prefix, allowing ``_`` and ``%`` wildcards. Without them, the predicate is pushed down to Parquet."""
    return like(text, lit(f"{_escape_backslashes(prefix)}%"))


def title_case(text: Column | str) -> Column:
    """Capitalise each word, including words after punctuation, which ``initcap`` alone misses."""
    tokens = regexp_extract_all(text, lit(r"\p{L}+|\P{L}+"), 0)
    return array_join(transform(tokens, lambda token: initcap(token)), "")


def dotted_thousands(number: Column | str) -> Column:
    """Format a number as an integer with Spanish thousands separators, such as ``1.234.567``."""
    return translate(format_number(number, 0), ",", ".")


def sql_literal(text: str) -> str:
    """Quote text as a Spark SQL string literal, escaping quotes, backslashes and ``${variable}`` substitution."""
    return (
        "'"
        + _escape_backslashes(text).replace("'", r"\'").replace("${", r"$\u007B")
        + "'"
    )


def _escape_backslashes(pattern: str) -> str:
    return pattern.replace("\\", "\\\\")
