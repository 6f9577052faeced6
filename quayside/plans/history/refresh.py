"""Monthly refresh: update the history, then its yearly files and compact copy, then the dashboard metrics."""

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import year

from quayside.plans.dashboard.facts import summarise_stored
from quayside.plans.history.compact import (
    COMPACT,
    overwrite_compact_months,
    write_compact_history,
)
from quayside.plans.history.maintenance import update_history
from quayside.plans.history.yearly import (
    YEARLY,
    read_years,
    overwrite_years,
    split_by_year,
)
from quayside.sources import files
from quayside.sources.footers import count_by_partition
from quayside.sources.history import get_history_table
from quayside.sources.sinks import publish_json, publish_parquet
from quayside.sources.versioned import Version, VersionedTable

MONTHLY_FIGURES = "monthly_figures"


def refresh_all(
    spark: SparkSession, reports_dir: str, history_path: str, out_dir: str
) -> DataFrame:
    """Run all refresh stages and return their metrics by year. An error in one stage stops the later ones.

    Each output records the history version it was built from. A restart, or a run with no new data, skips outputs
    that are up to date, and a normal monthly run overwrites only the affected year and month partitions of the copies.
    """
    update_history(spark, reports_dir, history_path)
    history = get_history_table(spark, history_path)
    current_version = history.version()
    refresh_fns = {
        YEARLY: _refresh_yearly_files,
        COMPACT: _refresh_compact_history,
        MONTHLY_FIGURES: _refresh_monthly_figures,
    }
    for name, refresh_fn in refresh_fns.items():
        if (
            output_version := _read_output_version(spark, out_dir, name)
        ) != current_version:
            refresh_fn(history, out_dir, current_version.changed_since(output_version))
            _write_output_version(spark, out_dir, name, current_version)
    return _figures_by_year(spark, out_dir)


def _read_output_version(
    spark: SparkSession, out_dir: str, name: str
) -> Version | None:
    version_path = f"{out_dir}/_{name}.json"
    if files.exists(spark, version_path) and files.exists(spark, f"{out_dir}/{name}"):
        return Version(**json.loads(files.read_text(spark, version_path)))
    return None


def _write_output_version(
    spark: SparkSession, out_dir: str, name: str, version: Version
) -> None:
    publish_json(spark, asdict(version), out_dir, f"_{name}.json")


def _refresh_yearly_files(
    history: VersionedTable, out_dir: str, changed: list[str] | None
) -> None:
    if changed is None:
        split_by_year(history.spark, history.path, out_dir)
    else:
        overwrite_years(
            history.read(), out_dir, {int(period[:4]) for period in changed}
        )


def _refresh_compact_history(
    history: VersionedTable, out_dir: str, changed: list[str] | None
) -> None:
    if changed is None:
        write_compact_history(history.read(), f"{out_dir}/{COMPACT}")
    else:
        overwrite_compact_months(history.read(changed), f"{out_dir}/{COMPACT}")


def _refresh_monthly_figures(
    history: VersionedTable, out_dir: str, _: list[str] | None
) -> None:
    """Recompute all months, skipping tax rows, since an item can move from any earlier month to a new one."""
    facts_df = summarise_stored(history.spark, f"{out_dir}/{COMPACT}")
    publish_parquet(
        facts_df.select("month_start", "fob_usd", "item_count", "electricity_usd"),
        out_dir,
        MONTHLY_FIGURES,
    )


def _figures_by_year(spark: SparkSession, out_dir: str) -> DataFrame:
    row_counts_df = count_by_partition(
        spark, lambda session: read_years(session, out_dir), "year_no"
    )
    metrics_df = (
        spark.read.parquet(f"{out_dir}/{MONTHLY_FIGURES}")
        .groupBy(year("month_start").alias("year_no"))
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("fob_usd", "item_count", "electricity_usd")
            )
        )
    )
    return row_counts_df.join(metrics_df, "year_no", "left").fillna(0, ["item_count"])
