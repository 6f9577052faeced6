"""A manually maintained tariff code watchlist: one code per line with an optional note, plus comments and blanks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract

from quayside.errors import MissingInput
from quayside.sources import files
from quayside.sources.tables import load_table

LEADING_CODE_PATTERN = r"(?U)^\s*([0-9]{2,6})"


def parse_watchlist(lines_df: DataFrame) -> DataFrame:
    """Extract the distinct ``code`` values from ``line_text``: two or more leading digits, truncated to six."""
    codes_df = lines_df.select(
        regexp_extract("line_text", LEADING_CODE_PATTERN, 1).alias("code")
    )
    return codes_df.filter(col("code") != "").distinct()


def load_watchlist(
    spark: SparkSession, data_dir: str, text_file: str | None = None
) -> DataFrame:
    """Load watchlist codes from ``text_file``, defaulting to the ``watchlist_lines`` table in ``data_dir``."""
    if text_file is None:
        return parse_watchlist(load_table(spark, data_dir, "watchlist_lines"))
    if not files.exists(spark, text_file):
        raise MissingInput(f"The watchlist {text_file} does not exist.")
    return parse_watchlist(spark.read.text(text_file).toDF("line_text"))


def require_codes(codes_df: DataFrame) -> None:
    if codes_df.isEmpty():
        raise MissingInput(
            "The watchlist holds no valid code: a line must start with two or more digits."
        )
