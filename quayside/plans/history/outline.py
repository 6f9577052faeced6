"""Monthly summaries for validating the result of a load, update or reload."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when


def summarise_load(history_df: DataFrame) -> DataFrame:
    """Return each month's row count, declaration count, tax total, and first and last declaration."""
    return (
        history_df.groupBy("periodo", "destinacion")
        .agg(count("*").alias("row_count"), F.sum("arancel_monto").alias("tax_usd"))
        .groupBy("periodo")
        .agg(
            F.sum("row_count").alias("row_count"),
            count("destinacion").alias("declaration_count"),
            F.sum("tax_usd").alias("tax_usd"),
            F.min("destinacion").alias("first_declaration"),
            F.max("destinacion").alias("last_declaration"),
        )
    )


def summarise_update(
    history_df: DataFrame, written_periods: Collection[str]
) -> DataFrame:
    """Return each month's row count, declaration count and tax total, flagging new months as ``appended``."""
    is_appended = col("periodo").isin(list(written_periods)).alias("appended")
    return summarise_load(history_df).select(
        "periodo", is_appended, "row_count", "declaration_count", "tax_usd"
    )


def summarise_reload(
    before_df: DataFrame, after_df: DataFrame, written_periods: Collection[str]
) -> DataFrame:
    """Label each month as replaced, added or kept by a reload, with its row counts before and after."""
    is_unchanged = ~col("periodo").isin(list(written_periods))
    change_kind = (
        when(is_unchanged, "kept").when(isnull("count"), "added").otherwise("replaced")
    )
    return (
        after_df.groupBy("periodo")
        .agg(count("*").alias("rows_after"), F.sum("arancel_monto").alias("tax_usd"))
        .join(before_df.groupBy("periodo").count(), "periodo", "left")
        .withColumns(
            {"change_kind": change_kind, "rows_before": coalesce("count", lit(0))}
        )
        .select("periodo", "change_kind", "rows_before", "rows_after", "tax_usd")
    )
