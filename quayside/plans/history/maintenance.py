"""Load, update, reload and rebuild the history. Each job commits its changes atomically."""

import json
import logging
from dataclasses import dataclass

from pyspark.sql import SparkSession

from quayside.errors import JobError, MissingInput, OutputExistsError
from quayside.plans.history.order import in_history_order, require_sorted_after
from quayside.plans.ingest.convert import iter_month_batches, replace_monthly_files
from quayside.plans.ingest.discovery import ALL_PERIODS, PeriodFilter
from quayside.sources import files
from quayside.sources.history import (
    has_history,
    get_history_table,
    list_monthly_files,
    read_monthly_files,
)
from quayside.sources.reports import (
    list_report_periods,
    scan_reports,
    parse_scanned_records,
)
from quayside.sources.sinks import publish_json
from quayside.sources.versioned import PartitionFolders, VersionedTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class HistoryReport:
    """Row counts per month after a job, and the months that the job wrote."""

    month_rows: dict[str, int]
    written: list[str]

    @property
    def row_count(self) -> int:
        return sum(self.month_rows.values())

    @property
    def first_period(self) -> str | None:
        return min(self.month_rows, default=None)

    @property
    def last_period(self) -> str | None:
        return max(self.month_rows, default=None)

    def __str__(self) -> str:
        return (
            f"Wrote {len(self.written)} months. The history has {self.row_count:,} rows "
            f"in {len(self.month_rows)} months, from {self.first_period} to {self.last_period}."
        )


def register_parquet_history(
    spark: SparkSession, parquet_path: str, history_path: str
) -> None:
    """Register plain Parquet, such as a single consolidated file, as a versioned history table without copying it."""
    if get_history_table(spark, parquet_path).exists() or not has_history(
        spark, parquet_path
    ):
        raise MissingInput(f"There is no plain Parquet history at {parquet_path}.")
    get_history_table(spark, history_path).adopt(parquet_path)


def build_history(
    spark: SparkSession,
    reports_dir: str,
    history_path: str,
    months: PeriodFilter = ALL_PERIODS,
    *,
    force: bool = False,
    monthly_dir: str | None = None,
    keep_monthly: bool = False,
) -> HistoryReport:
    """Build the history from text reports, and commit it once it is complete.

    Months are written in batches directly to the table's folders, with a checkpoint after each batch. A restart,
    forced or not, resumes from the checkpoints, so nothing is converted twice and no intermediate copy remains.
    Unless ``force`` is set, months with a file in ``monthly_dir`` are read from that file. ``keep_monthly`` writes
    monthly files for the other months.
    """
    history = _open_history_for_overwrite(spark, history_path, force)
    periods = months.among(list_report_periods(spark, reports_dir))
    if not periods:
        raise MissingInput(
            f"There is no report of the requested months in {reports_dir}."
        )
    monthly_dir = monthly_dir or f"{history_path}/_monthly"
    # Checkpoints are scoped to the table version and load mode, so those of a completed load are never reused.
    checkpoint_dir = (
        f"{history_path}/_loads/{history.version().number}{'-forced' if force else ''}"
    )
    completed = _get_completed_months(history, checkpoint_dir)
    pending = set(periods) - completed.keys()
    converted = (
        set() if force else pending & list_monthly_files(spark, monthly_dir).keys()
    )
    for batch in (
        *iter_month_batches(converted),
        *iter_month_batches(pending - converted),
    ):
        if converted.issuperset(batch):
            written_folders = history.write(
                in_history_order(read_monthly_files(spark, monthly_dir, batch))
            )
        else:
            written_folders = history.write(
                in_history_order(
                    parse_scanned_records(scan_reports(spark, reports_dir, batch))
                )
            )
            if keep_monthly:
                replace_monthly_files(history.scan(written_folders), monthly_dir, batch)
        checkpoint = {period: written_folders.get(period, []) for period in batch}
        publish_json(
            spark, checkpoint, checkpoint_dir, f"{files.generate_unique_name()}.json"
        )
        completed |= checkpoint
    history.overwrite_with(
        {period: completed[period] for period in periods if completed[period]}
    )
    return _build_full_report(history)


def update_history(
    spark: SparkSession,
    reports_dir: str,
    history_path: str,
    months: PeriodFilter = ALL_PERIODS,
    *,
    force: bool = False,
) -> HistoryReport:
    """Append months newer than the latest stored month, or build the history if it does not exist.

    Only reports for the new months are read and existing data is never rewritten, so it is safe to run at any time.
    """
    if force:
        raise JobError(
            "An update never rewrites the history, so it cannot be forced. Rebuild or reload instead."
        )
    history = get_history_table(spark, history_path)
    if not history.exists():
        return build_history(spark, reports_dir, history_path, months)
    if history.version().batch_id >= 0:
        raise JobError(
            f"A stream keeps {history_path} and would load the same reports again. Watch instead."
        )
    row_counts = _count_month_rows(history)
    latest_period = max(row_counts, default="")
    new_periods = [
        period
        for period in months.among(list_report_periods(spark, reports_dir))
        if period > latest_period
    ]
    if not new_periods:
        return _build_report(row_counts, [])
    records = in_history_order(
        parse_scanned_records(scan_reports(spark, reports_dir, new_periods))
    )
    appended_periods = history.append(
        records, check=lambda rows: require_sorted_after(rows, latest_period)
    )
    return _build_report(
        row_counts | _count_month_rows(history, appended_periods), appended_periods
    )


def reload_months(
    spark: SparkSession,
    reports_dir: str,
    history_path: str,
    months: PeriodFilter = ALL_PERIODS,
) -> HistoryReport:
    """Overwrite or add each month that has records in the reports, leaving other partitions untouched."""
    history = get_history_table(spark, history_path)
    if not history.exists():
        raise MissingInput(
            f"There is no maintained history at {history_path}. Build or adopt one first."
        )
    periods = months.among(list_report_periods(spark, reports_dir))
    if not periods:
        return _build_report(_count_month_rows(history), [])
    records = parse_scanned_records(scan_reports(spark, reports_dir, periods))
    replaced_periods = history.replace_partitions(in_history_order(records))
    return _build_report(_count_month_rows(history), replaced_periods)


def rebuild_history(
    spark: SparkSession, monthly_dir: str, history_path: str, *, force: bool = False
) -> HistoryReport:
    """Consolidate all monthly files into a new history, tolerating reordered or missing columns."""
    if not list_monthly_files(spark, monthly_dir):
        raise MissingInput(
            f"There is no monthly file named impo_YYYYMM in {monthly_dir}."
        )
    history = _open_history_for_overwrite(spark, history_path, force)
    history.overwrite(in_history_order(read_monthly_files(spark, monthly_dir)))
    return _build_full_report(history)


def _get_completed_months(
    history: VersionedTable, checkpoint_dir: str
) -> PartitionFolders:
    """Return an interrupted load's checkpointed months whose folders still exist. Empty months have no folders."""
    completed = {}
    for file_name in files.list_visible_names(history.spark, checkpoint_dir):
        completed |= json.loads(
            files.read_text(history.spark, f"{checkpoint_dir}/{file_name}")
        )
    return {
        period: folders
        for period, folders in completed.items()
        if all(map(history.holds, folders))
    }


def _build_full_report(history: VersionedTable) -> HistoryReport:
    row_counts = _count_month_rows(history)
    return _build_report(row_counts, sorted(row_counts))


def _open_history_for_overwrite(
    spark: SparkSession, path: str, force: bool
) -> VersionedTable:
    history = get_history_table(spark, path)
    if history.exists() and not force:
        raise OutputExistsError(
            f"There is a history at {path} already. Force the job to replace it."
        )
    if not history.exists() and has_history(spark, path):
        raise OutputExistsError(
            f"{path} is plain Parquet. Adopt it into a new folder to maintain it there."
        )
    return history


def _count_month_rows(
    history: VersionedTable, periods: list[str] | None = None
) -> dict[str, int]:
    """Return row counts per month. Only base or mixed folders are scanned, since their files may contain any month."""
    version = history.version()
    row_counts = history.written_rows(periods)
    if version.base or version.mixed:
        _, unpartitioned_rows = history.scans(periods)
        row_counts.update(dict(unpartitioned_rows.groupBy("periodo").count().collect()))
    return dict(row_counts)


def _build_report(
    month_rows: dict[str, int], written_periods: list[str]
) -> HistoryReport:
    report = HistoryReport(month_rows, written_periods)
    log.info("%s", report)
    return report
