"""Exactly-once ingestion of new report files from a directory into the history table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayside.errors import OutputExistsError
from quayside.operators.months import collect_periods
from quayside.plans.history.order import in_history_order
from quayside.sources.history import get_history_table
from quayside.sources.reports import scan_reports, parse_scanned_records, stream_reports
from quayside.sources.scratch import materialize
from quayside.streaming.runner import FILES_PER_BATCH, run_available_now


def ingest_new_reports(
    spark: SparkSession,
    reports_dir: str,
    history_path: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest the files not processed by earlier runs, regardless of month, and return the history.

    Each batch re-sorts and rewrites only the months it affects. The stream tracks only its own runs, so it rejects
    a history that was loaded another way. Files are tracked by path, so a corrected report must go through
    ``reload_months``. A reload may include files that the stream has not processed yet, so a new file for a
    reloaded month triggers another reload of that month instead of being appended.
    """
    history = get_history_table(spark, history_path)
    if history.exists() and history.version().batch_id < 0:
        raise OutputExistsError(
            f"{history_path} was not loaded by watching, which would load its reports again. Update it."
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        records = materialize(parse_scanned_records(batch), "batch-records")
        batch_periods = set(collect_periods(records))
        reloaded_periods = batch_periods & set(history.version().replaced)
        merged = history.read(batch_periods - reloaded_periods).unionByName(
            records.filter(~col("periodo").isin(list(reloaded_periods)))
        )
        if reloaded_periods:
            merged = merged.unionByName(
                parse_scanned_records(
                    scan_reports(spark, reports_dir, reloaded_periods)
                )
            )
        history.merge_batch(in_history_order(merged), batch_id)

    run_available_now(
        stream_reports(spark, reports_dir, files_per_batch),
        process_batch,
        history_path,
        history,
    )
    return history.read()
