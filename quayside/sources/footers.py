"""Row counts for partitioned Parquet, read from footer metadata without scanning the data."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

# Count pushdown requires the DataSource V2 Parquet reader, which can only be selected at session level.
FOOTER_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def count_by_partition(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame], *columns: str
) -> DataFrame:
    """Return the ``row_count`` per partition from the footers of the files that ``read_fn`` loads.

    ``columns`` must list all partition columns, or Spark falls back to a full scan. The count runs eagerly in a
    separate session, so the configuration of the caller's other queries is unaffected.
    """
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | FOOTER_SETTINGS
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)
    counts_df = read_fn(session).groupBy(*columns).agg(count("*").alias("row_count"))
    return spark.createDataFrame(counts_df.toArrow())
