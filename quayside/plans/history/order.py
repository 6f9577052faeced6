"""Sort rows by the history sort key and validate the sort order of stored files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, regexp_extract, struct

from quayside.errors import OutOfOrderError
from quayside.operators.ranking import sort_with_salt
from quayside.operators.sequence import count_adjacent_matches
from quayside.sources.history import get_history_table, read_history
from quayside.sources.schema import HISTORY_ORDER


def in_history_order(df: DataFrame) -> DataFrame:
    """Range-partition and sort on the full sort key, so that a large month is written by many tasks."""
    return sort_with_salt(df, *HISTORY_ORDER)


def count_order_violations(scan_df: DataFrame) -> int:
    """Count the rows of a Parquet scan that sort before the previous stored row."""
    sort_key = [
        expr
        for name in HISTORY_ORDER
        for expr in (isnull(name).alias(f"no_{name}"), col(name))
    ]
    # Order files by their month partition, if any, regardless of which run wrote them.
    positions_df = scan_df.select(
        *HISTORY_ORDER,
        regexp_extract("_metadata.file_path", "/periodo=([0-9]{6})/", 1).alias(
            "month_folder"
        ),
        "_metadata.file_path",
        "_metadata.row_index",
    )
    predicates = {"descents": lambda prev, curr: curr < prev}
    counts_df = count_adjacent_matches(
        positions_df,
        ["month_folder", "file_path"],
        "row_index",
        struct(*sort_key),
        predicates,
    )
    return counts_df.agg(F.sum("descents")).first()[0] or 0


def count_history_order_violations(spark: SparkSession, history_path: str) -> int:
    """Count the sort order violations in a stored history."""
    table = get_history_table(spark, history_path)
    scans = table.scans() if table.exists() else [read_history(spark, history_path)]
    return sum(count_order_violations(scan_df) for scan_df in scans)


def require_sorted_after(scan_df: DataFrame, last_period: str | None) -> None:
    """Raise ``OutOfOrderError`` unless the stored rows are sorted and all come after ``last_period``."""
    if last_period and not scan_df.filter(col("periodo") <= last_period).isEmpty():
        raise OutOfOrderError(
            f"The new rows do not all come after {last_period}; the history was left as it is."
        )
    if violation_count := count_order_violations(scan_df):
        raise OutOfOrderError(
            f"The new rows are out of order in {violation_count} places; the history was left as it is."
        )
