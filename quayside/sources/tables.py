"""Loaders for a data folder's tables, each a ``<name>.parquet`` file or folder. The history table is ``impo``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayside.errors import JobError
from quayside.functions.periods import shift_period
from quayside.sources import files
from quayside.sources.history import get_history_table, last_period, read_history
from quayside.sources.schema import TABLE_SCHEMAS


def history_path(data_dir: str) -> str:
    return f"{data_dir}/impo.parquet"


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history from ``data_dir``, raising ``MissingInput`` if there is none."""
    return read_history(spark, history_path(data_dir))


def load_last_months(spark: SparkSession, data_dir: str, months: int = 1) -> DataFrame:
    """Load the history's latest ``months`` calendar months without reading the files of earlier months."""
    history_df = load_history(spark, data_dir)
    latest = last_period(spark, history_path(data_dir))
    return (
        history_df.filter(col("periodo") >= shift_period(latest, 1 - months))
        if latest
        else history_df
    )


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def register_tables(spark: SparkSession, data_dir: str) -> None:
    """Register each table in ``data_dir``, except the history, as a temporary view of the same name."""
    for name in TABLE_SCHEMAS.keys() - {"impo"}:
        if files.exists(spark, f"{data_dir}/{name}.parquet"):
            load_table(spark, data_dir, name).createOrReplaceTempView(name)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's plain Parquet files as a stream."""
    if name == "impo" and get_history_table(spark, history_path(data_dir)).exists():
        raise JobError(
            "A maintained history replaces whole months, so its rows cannot be streamed; its versions can."
        )
    # By default Spark ignores files over a week older than the latest one, but data can arrive arbitrarily late.
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A file stream source requires a directory or a glob. Using a glob also supports single-file tables.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
