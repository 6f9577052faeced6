"""Data quality checks on raw report lines before they are loaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    regexp_extract,
    struct,
    trim,
    when,
)

from quayside.operators.sequence import count_adjacent_matches
from quayside.sources.reports import (
    FIELD_COUNT,
    is_after_header,
    field_count,
    file_period,
    is_record,
    line_field,
)
from quayside.sources.sinks import publish_parquet

FOOTER_PATTERN = r"^ *([0-9]{1,18}) rows selected\. *\z"
QUARANTINE = "rejected_lines"


def rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines that are not a record, a blank line, a footer or a repeat of their file's header."""
    headers_df = lines_df.filter(~is_after_header()).select("file_path", "line_text")
    unclassified_df = _classify_lines(lines_df).filter(col("kind") == "other")
    rejected_df = unclassified_df.join(
        headers_df, ["file_path", "line_text"], "left_anti"
    )
    return rejected_df.select("file_path", "line_no", "line_text")


def audit_lines(lines_df: DataFrame, out_dir: str) -> DataFrame:
    """Reconcile each file's line counts with its footer and quarantine the rejected lines."""
    quarantine_df = publish_parquet(rejected_lines(lines_df), out_dir, QUARANTINE).rows
    kind, num_fields = col("kind"), col("width")
    is_footer = kind == "footer"
    declared_count = when(
        is_footer, regexp_extract("line_text", FOOTER_PATTERN, 1).try_cast("bigint")
    )
    counts_df = (
        _classify_lines(lines_df)
        .withColumn("width", when(kind == "record", field_count()))
        .groupBy("file_path")
        .agg(
            count("*").alias("line_count"),
            count(num_fields).alias("record_count"),
            count_if(num_fields < FIELD_COUNT).alias("short_count"),
            count_if(num_fields > FIELD_COUNT).alias("long_count"),
            count_if(kind == "blank").alias("blank_count"),
            max_by(declared_count, when(is_footer, col("line_no"))).alias(
                "declared_count"
            ),
        )
    )
    rejected_count = coalesce("count", lit(0))
    return counts_df.join(
        quarantine_df.groupBy("file_path").count(), "file_path", "left"
    ).select(
        *counts_df.columns[:-1],
        rejected_count.alias("rejected_count"),
        "declared_count",
        col("declared_count")
        .eqNullSafe(col("record_count") + rejected_count)
        .alias("is_complete"),
    )


def count_arrival_order_violations(lines_df: DataFrame) -> DataFrame:
    """Count, per month, the records whose period or declaration sorts before that of the previous record to arrive.

    Any violation means that appending the files in arrival order would break the history's sort order.
    """
    predicates = {
        "period_descents": lambda prev, curr: curr["period"] < prev["period"],
        "declaration_descents": lambda prev, curr: (curr["period"] == prev["period"])
        & (curr < prev),
    }
    sort_key = struct(
        file_period().alias("period"), line_field("destinacion").alias("declaration")
    )
    return (
        count_adjacent_matches(
            lines_df.filter(is_record()),
            ["received_at", "file_path"],
            "line_no",
            sort_key,
            predicates,
        )
        .groupBy(file_period().alias("periodo"))
        .agg(
            F.sum("row_count").alias("record_count"),
            *(F.sum(name).alias(name) for name in predicates),
        )
    )


def _classify_lines(lines_df: DataFrame) -> DataFrame:
    kind = (
        when(is_record(), "record")
        .when(~is_after_header(), "header")
        .when(trim("line_text") == "", "blank")
        .when(col("line_text").rlike(FOOTER_PATTERN), "footer")
        .otherwise("other")
    )
    return lines_df.withColumn("kind", kind)
