"""Filters and aggregations shared by the sheets. "Recent" means the last twelve months of the history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, year

from quayside.functions.numbers import BILLION
from quayside.operators.ranking import share_of_group


def filter_non_electricity(facts: DataFrame) -> DataFrame:
    """Keep fact rows that include non-electricity items."""
    return facts.filter(col("fob_usd").isNotNull())


def year_no() -> Column:
    return year("month_start").alias("year_no")


def sum_in_billions(measure: Column | str) -> Column:
    return F.sum(measure) / BILLION


def moving_average(*partition_cols: str) -> Column:
    """Average ``fob_bn`` over the current month and up to eleven preceding rows in the same partition."""
    return avg("fob_bn").over(
        Window.partitionBy(*partition_cols).orderBy("month_start").rowsBetween(-11, 0)
    )


def aggregate_recent_fob(facts: DataFrame, *dimensions: str) -> DataFrame:
    """Sum recent FOB by ``dimensions`` as ``recent_bn``, dropping groups with no recent items."""
    return (
        facts.groupBy(*dimensions)
        .agg(sum_in_billions("fob_recent_usd").alias("recent_bn"))
        .dropna(subset="recent_bn")
    )


def with_share(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Add each row's share of ``recent_bn`` as ``fob_share``. Rows filtered out later remain in the denominator."""
    return df.withColumn("fob_share", share_of_group("recent_bn", *partition_cols))


def compute_yearly_shares(facts: DataFrame, dimension: str) -> DataFrame:
    """Compute the ``fob_share`` of each ``dimension`` member within each year."""
    totals_df = (
        filter_non_electricity(facts)
        .groupBy(year_no(), dimension)
        .agg(F.sum("fob_usd").alias("fob_usd"))
    )
    return totals_df.select(
        "year_no", dimension, share_of_group("fob_usd", "year_no").alias("fob_share")
    )
