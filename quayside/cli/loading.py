"""Commands that ingest reports into the history table. Each returns the results to print, if any."""

from argparse import Namespace
from itertools import chain

from pyspark.sql import SparkSession

from quayside.errors import OutOfOrderError
from quayside.plans.history import maintenance
from quayside.plans.history.compact import COMPACT, write_compact_history
from quayside.plans.history.item_table import upsert_items
from quayside.plans.history.order import count_history_order_violations
from quayside.plans.history.outline import summarise_load
from quayside.plans.history.refresh import refresh_all
from quayside.plans.history.unattended import update_from_archives
from quayside.plans.history.yearly import YEARLY, split_by_year
from quayside.plans.ingest.audit import audit_lines
from quayside.plans.ingest.convert import convert_reports, convert_reports_strictly
from quayside.plans.ingest.discovery import PeriodFilter
from quayside.plans.ingest.queries import download_plan
from quayside.plans.ingest.unpack import unpack_archives
from quayside.sources import files
from quayside.sources.history import get_history_table, read_history
from quayside.sources.reports import (
    number_lines,
    list_report_periods,
    scan_reports,
    parse_scanned_records,
)
from quayside.sources.tables import history_path, load_table
from quayside.streaming.ingest import ingest_new_reports


def plan(spark: SparkSession, args: Namespace) -> list:
    """List the published months and the action available for each (dry run)."""
    return [download_plan(spark, args.data).orderBy("periodo", ascending=False)]


def unpack(spark: SparkSession, args: Namespace) -> list:
    """Extract the import report from each archive."""
    return [unpack_archives(spark, args.archives, args.reports).orderBy("archive")]


def audit(spark: SparkSession, args: Namespace) -> list:
    """Reconcile each report's lines against its footer and quarantine rejected lines."""
    return [
        audit_lines(number_lines(scan_reports(spark, args.reports)), args.out).orderBy(
            "is_complete", "file_path"
        )
    ]


def convert(spark: SparkSession, args: Namespace) -> None:
    """Convert reports to monthly Parquet files, tolerating short lines and malformed numbers."""
    periods = _get_month_selection(args).among(list_report_periods(spark, args.reports))
    convert_reports(spark, args.reports, args.monthly, periods, args.force)


def convert_strict(spark: SparkSession, args: Namespace) -> None:
    """Convert reports to Parquet, rejecting any file with a malformed number."""
    convert_reports_strictly(spark, args.reports, args.out, args.force)


def load(spark: SparkSession, args: Namespace) -> None:
    """Build the history table from reports."""
    options = {
        "force": args.force,
        "monthly_dir": args.monthly_dir,
        "keep_monthly": args.keep_monthly,
    }
    maintenance.build_history(
        spark, args.reports, args.history, _get_month_selection(args), **options
    )


def adopt(spark: SparkSession, args: Namespace) -> None:
    """Register existing Parquet data as a history table without copying it."""
    maintenance.register_parquet_history(spark, args.parquet, args.history)


def update(spark: SparkSession, args: Namespace) -> None:
    """Append months newer than the latest month in the history table."""
    maintenance.update_history(
        spark, args.reports, args.history, _get_month_selection(args), force=args.force
    )


def catch_up(spark: SparkSession, args: Namespace) -> list:
    """Extract and append all published months newer than the latest in the data directory's history table."""
    pages_df = load_table(spark, args.data, "listing_pages")
    status_df = update_from_archives(
        pages_df, args.archives, history_path(args.data), args.keep_reports
    )
    return [status_df.orderBy("periodo", ascending=False)]


def reload(spark: SparkSession, args: Namespace) -> None:
    """Overwrite republished months or backfill late-arriving ones."""
    maintenance.reload_months(
        spark, args.reports, args.history, _get_month_selection(args)
    )


def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Build the history table from monthly Parquet files."""
    maintenance.rebuild_history(spark, args.monthly, args.history, force=args.force)


def watch(spark: SparkSession, args: Namespace) -> None:
    """Append report files not yet processed by previous runs of this command."""
    ingest_new_reports(spark, args.reports, args.history, args.files_per_batch)


def verify(spark: SparkSession, args: Namespace) -> list:
    """Validate the history table's sort order and show a summary by month."""
    if violation_count := count_history_order_violations(spark, args.history):
        raise OutOfOrderError(
            f"The history is out of order in {violation_count} places. Reloading a month sorts it again."
        )
    summary_df = summarise_load(read_history(spark, args.history))
    return [summary_df.orderBy("periodo", ascending=False), "The history is in order."]


def unused(spark: SparkSession, args: Namespace) -> list:
    """List a history table's unreferenced paths, or a directory's superseded outputs. Nothing is deleted."""
    history_tables = (
        get_history_table(spark, path)
        for path in (args.folder, f"{args.folder}/{COMPACT}")
    )
    superseded_paths = (
        files.list_superseded(spark, folder)
        for folder in (args.folder, f"{args.folder}/{YEARLY}")
    )
    return [
        *chain(*(table.unused_folders() for table in history_tables), *superseded_paths)
    ]


def merge_items(spark: SparkSession, args: Namespace) -> None:
    """Upsert reports into the item table. The latest report takes precedence."""
    periods = _get_month_selection(args).among(list_report_periods(spark, args.reports))
    upsert_items(
        parse_scanned_records(scan_reports(spark, args.reports, periods)), args.items
    )


def split(spark: SparkSession, args: Namespace) -> None:
    """Write the history table as one set of files per year."""
    split_by_year(spark, args.history, args.out)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Write a copy of the history table without tax rows, making item-level reports several times faster."""
    write_compact_history(read_history(spark, args.history), history_path(args.out))


def refresh(spark: SparkSession, args: Namespace) -> list:
    """Update the history table, then its yearly files and compact copy, then the dashboard's monthly metrics."""
    return [refresh_all(spark, args.reports, args.history, args.out).orderBy("year_no")]


def _get_month_selection(args: Namespace) -> PeriodFilter:
    return PeriodFilter(args.first, args.last, args.only)


_MONTH_FLAGS = ("--from", "--to", "--only")

COMMANDS = {
    plan: ("data",),
    unpack: ("archives", "reports"),
    audit: ("reports", "out"),
    convert: ("reports", "monthly", *_MONTH_FLAGS, "--force"),
    convert_strict: ("reports", "out", "--force"),
    load: (
        "reports",
        "history",
        *_MONTH_FLAGS,
        "--force",
        "--monthly-dir",
        "--keep-monthly",
    ),
    adopt: ("parquet", "history"),
    update: ("reports", "history", *_MONTH_FLAGS, "--force"),
    catch_up: ("data", "archives", "--keep-reports"),
    reload: ("reports", "history", *_MONTH_FLAGS),
    rebuild: ("monthly", "history", "--force"),
    watch: ("reports", "history", "--files-per-batch"),
    verify: ("history",),
    unused: ("folder",),
    merge_items: ("reports", "items", *_MONTH_FLAGS),
    split: ("history", "out"),
    compact: ("history", "out"),
    refresh: ("reports", "history", "out"),
}
