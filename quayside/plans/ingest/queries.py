"""Queries that run the pre-load checks on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.months import collect_periods
from quayside.plans.ingest.audit import count_arrival_order_violations, audit_lines
from quayside.plans.ingest.discovery import extract_links, plan_downloads
from quayside.sources.history import has_history
from quayside.sources.scratch import create_scratch_folder
from quayside.sources.tables import history_path, load_history, load_table


def listing_links(
    spark: SparkSession, data_dir: str, site: str = "https://aduana.example"
) -> DataFrame:
    """Return the download URL of every month in each snapshot of the publisher's page."""
    return extract_links(load_table(spark, data_dir, "listing_pages"), site)


def download_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each published month as loaded, due, available for backfill, or unusable."""
    loaded_periods = (
        collect_periods(load_history(spark, data_dir))
        if has_history(spark, history_path(data_dir))
        else []
    )
    pages_df = load_table(spark, data_dir, "listing_pages")
    members_df = load_table(spark, data_dir, "archive_members")
    return plan_downloads(pages_df, members_df, loaded_periods)


def report_line_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile each report's line counts with its footer and write rejected lines to a quarantine table."""
    return audit_lines(
        load_table(spark, data_dir, "report_lines"),
        out_dir or create_scratch_folder(spark, "line-audit"),
    )


def arrival_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sort order violations that appending reports to the history in arrival order would cause."""
    return count_arrival_order_violations(load_table(spark, data_dir, "report_lines"))
