"""Upsert republished and new months into the stored dataset.

A change to one month can affect others: items can move between months, and a new latest month shifts both
twelve-month windows. A compact history is therefore stored alongside the dataset. Only its changed months are
overwritten, and the dataset is re-aggregated from it. Tax rows for unchanged months are never re-read.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quayside.functions.periods import date_to_period
from quayside.plans.dashboard.dataset import (
    DATASET,
    FIGURES,
    publish_dataset,
    publish_figures,
    read_figures,
    count_rows_by_month,
)
from quayside.plans.dashboard.facts import ALL_DIMENSIONS, load_facts
from quayside.plans.dashboard.measures import filter_non_electricity
from quayside.plans.history.compact import (
    COMPACT,
    overwrite_compact_months,
    write_compact_history,
)
from quayside.sources import files
from quayside.sources.history import has_history
from quayside.sources.scratch import materialize
from quayside.sources.tables import load_history


def prepare_restatement(spark: SparkSession, data_dir: str, stored_dir: str) -> None:
    """Write the compact history and the dataset for ``data_dir``, skipping any that already exist."""
    compact_path = f"{stored_dir}/{COMPACT}"
    if not has_history(spark, compact_path):
        write_compact_history(
            load_history(spark, data_dir), compact_path, by_month=False
        )
    if not files.find_last_published(spark, stored_dir, f"{DATASET}.parquet"):
        publish_dataset(
            load_facts(spark, data_dir, *ALL_DIMENSIONS, source=compact_path),
            stored_dir,
        )


def restate(updates_df: DataFrame, data_dir: str, stored_dir: str) -> DataFrame:
    """Upsert whole months of records and return the same dataset that a full rebuild would produce.

    The operation is idempotent: months may arrive out of order or more than once, and an interrupted run can be
    completed by rerunning it. Any build figures stored with the dataset are also updated so that the pages can be
    republished.
    """
    spark = updates_df.sparkSession
    compact_path = f"{stored_dir}/{COMPACT}"
    overwrite_compact_months(updates_df, compact_path)
    facts = load_facts(spark, data_dir, *ALL_DIMENSIONS, source=compact_path)
    if files.find_last_published(spark, stored_dir, FIGURES):
        facts = materialize(facts, "dashboard-facts")
        updated_counts_df = count_rows_by_month(updates_df)
        monthly_counts = read_figures(spark, stored_dir)["month_rows"] | dict(
            updated_counts_df.collect()
        )
        publish_figures(
            facts,
            spark.createDataFrame(monthly_counts.items(), updated_counts_df.schema),
            stored_dir,
        )
    return publish_dataset(facts, stored_dir).rows


def compare_datasets(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare old and new FOB by month and chapter, including the new item count and recent FOB."""
    old_fob_df = filter_non_electricity(old_df).select(
        "month_start", "chapter_code", col("fob_usd").alias("old_fob_usd")
    )
    return (
        old_fob_df.unionByName(filter_non_electricity(new_df), allowMissingColumns=True)
        .groupBy(date_to_period("month_start").alias("periodo"), "chapter_code")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("old_fob_usd", "fob_usd", "item_count", "fob_recent_usd")
            )
        )
    )
