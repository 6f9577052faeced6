"""Data profiling: row counts, cardinalities, schema and ad hoc SQL."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    least,
    lit,
    struct,
    when,
)

from quayside.functions.periods import period_range_aggregates
from quayside.operators.items import ITEM_KEY
from quayside.sources.history import Source

VIEW_NAME = "impo"


def summarise_history(history: DataFrame) -> DataFrame:
    """Return one row with the history's row count, period range and exact distinct counts."""
    return history.agg(
        count("*").alias("row_count"),
        count_distinct("periodo").alias("month_count"),
        *period_range_aggregates(),
        count_distinct("nombre_importador").alias("importer_count"),
        count_distinct("pos_ncm").alias("tariff_count"),
    )


def summarise_source(source: Source) -> DataFrame:
    """Return one row of exact counts. The ``_with_null`` columns count null as a distinct value."""
    item_key = when(
        col("destinacion").isNotNull() & col("num_item").isNotNull(), struct(*ITEM_KEY)
    )
    distinct_columns = {
        "item": item_key,
        "importer": col("nombre_importador"),
        "tariff": col("pos_ncm"),
    }
    # Spark expands the input once per distinct count, so pre-aggregate the tax rows first.
    pre_aggregated = source.rows.groupBy(
        *ITEM_KEY, "nombre_importador", "pos_ncm"
    ).count()
    return pre_aggregated.agg(
        lit(source.name).alias("source_name"),
        coalesce(F.sum("count"), lit(0)).alias("row_count"),
        count_distinct("destinacion").alias("declaration_count"),
        *(
            count_distinct(column).alias(f"{name}_count")
            for name, column in distinct_columns.items()
        ),
        *(
            (count_distinct(column) + least(count_if(column.isNull()), lit(1))).alias(
                f"{name}s_with_null"
            )
            for name, column in distinct_columns.items()
        ),
    )


def run_sql(history: DataFrame, sql: str) -> DataFrame:
    """Run a Spark SQL query with the history registered as the temporary view ``impo``."""
    history.createOrReplaceTempView(VIEW_NAME)
    return history.sparkSession.sql(sql)


def describe_columns(history: DataFrame) -> DataFrame:
    return run_sql(history, f"DESCRIBE {VIEW_NAME}").select("col_name", "data_type")
