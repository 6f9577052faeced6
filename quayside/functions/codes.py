"""Column expressions for parsing tariff codes (``dddd.dd.dd``) and declaration numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace, substring

# Declared electricity values far exceed actual trade, so value reports treat this heading separately.
ELECTRICITY_HEADING = "2716"


def remove_dots(tariff: Column | str = "pos_ncm") -> Column:
    return replace(tariff, lit("."))


def ncm6(tariff: Column | str = "pos_ncm") -> Column:
    """Extract the six-digit Harmonized System (HS) code, which identifies a product internationally."""
    return substring(remove_dots(tariff), 1, 6)


def extract_heading(tariff: Column | str = "pos_ncm") -> Column:
    return substring(tariff, 1, 4)


def chapter_code(tariff: Column | str = "pos_ncm") -> Column:
    return substring(tariff, 1, 2)


def is_electricity(tariff: Column | str = "pos_ncm") -> Column:
    """Check for the electricity heading. Null-safe: a null tariff code returns false."""
    return extract_heading(tariff).eqNullSafe(ELECTRICITY_HEADING)


def regime_type(declaration: Column | str = "destinacion") -> Column:
    """Extract the customs regime, which follows the year and office code in a declaration number."""
    return substring(declaration, 6, 4)
