"""Validate codes in the history against lookup tables and profile importer names."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, trim

from quayside.functions.names import is_company, repair_enye
from quayside.functions.periods import period_range_aggregates
from quayside.operators.lookups import with_origin

# Maps each code column to its code_kind in the code_labels lookup table.
CODE_KINDS = {
    "adu": "office",
    "medio_transporte": "transport",
    "unidad_medida": "unit",
    "pais_origen": "country",
    "pais_procedencia": "country",
    "arancel_concepto": "tax",
}


def find_unmapped_codes(history: DataFrame, code_labels: DataFrame) -> DataFrame:
    """Find codes missing from ``code_labels``, with their row counts and whether they match after trimming."""
    # One single-column scan per code column is faster than exploding every row into six in a single scan.
    code_usage = reduce(
        DataFrame.union,
        (
            _summarize_code_usage(history, column, kind)
            for column, kind in CODE_KINDS.items()
        ),
    )
    return (
        code_usage.join(code_labels, ["code_kind", "code"], "left_anti")
        .withColumn("trimmed", trim("code"))
        .join(
            code_labels.withColumnRenamed("code", "trimmed"),
            ["code_kind", "trimmed"],
            "left",
        )
        .select(
            *code_usage.columns, col("code_label").isNotNull().alias("fixed_by_trim")
        )
        .drop("code_kind")
    )


def resolve_origin_codes(
    history: DataFrame, countries: DataFrame, code_labels: DataFrame
) -> DataFrame:
    """Return each origin code in the history with its resolved names, resolution method and row count."""
    code_counts = history.groupBy(trim("pais_origen").alias("origin_code")).count()
    return (
        with_origin(code_counts, countries, code_labels)
        .withColumn("row_count", col("count"))
        .drop("count")
    )


def profile_importer_names(history: DataFrame) -> DataFrame:
    """Repair and classify importer names. The regexes run once per distinct name rather than once per row."""
    name_counts = (
        history.groupBy(trim("nombre_importador").alias("importer")).count().dropna()
    )
    return name_counts.select(
        "importer",
        repair_enye(col("importer")).alias("repaired_name"),
        is_company("importer").alias("is_company"),
        col("count").alias("row_count"),
    )


def _summarize_code_usage(history: DataFrame, column: str, kind: str) -> DataFrame:
    grouped_by_code = history.dropna(subset=column).groupBy(col(column).alias("code"))
    code_usage = grouped_by_code.agg(
        count("*").alias("row_count"), *period_range_aggregates()
    )
    return code_usage.select(
        lit(kind).alias("code_kind"), lit(column).alias("column_name"), "*"
    )
