"""Streaming jobs over the tables in a data directory. Rerunning a job with the same ``out_dir`` resumes it."""

from pyspark.sql import DataFrame, SparkSession

from quayside.sources.history import get_history_table
from quayside.sources.scratch import create_scratch_folder
from quayside.sources.tables import history_path, load_history, stream_table
from quayside.sources.watchlist import load_watchlist
from quayside.streaming.alerts import (
    raise_price_alerts,
    raise_watchlist_alerts,
    track_new_products,
)
from quayside.streaming.runner import FILES_PER_BATCH
from quayside.streaming.totals import (
    update_monthly_totals_from_versions,
    update_delivery_windows,
    update_monthly_totals,
)


def stream_monthly_item_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update monthly FOB totals as tax rows arrive or months are loaded, counting each item once."""
    history_table = get_history_table(spark, history_path(data_dir))
    out_dir = out_dir or create_scratch_folder(spark, "stream")
    if history_table.exists():
        return update_monthly_totals_from_versions(history_table, out_dir)
    return update_monthly_totals(
        stream_table(spark, data_dir, "impo", files_per_batch), out_dir
    )


def stream_delivery_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Compute record counts and reporting lag per arrival day and reporting month."""
    lines = stream_table(spark, data_dir, "report_lines", files_per_batch)
    return update_delivery_windows(
        lines, out_dir or create_scratch_folder(spark, "stream")
    )


def stream_watchlist_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Raise one alert per incoming item whose tariff code is on the watchlist."""
    lines = stream_table(spark, data_dir, "report_lines", files_per_batch)
    return raise_watchlist_alerts(
        lines,
        load_watchlist(spark, data_dir),
        out_dir or create_scratch_folder(spark, "stream"),
    )


def stream_price_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Raise alerts for incoming items whose unit price is outside their product's historical IQR fences."""
    lines = stream_table(spark, data_dir, "report_lines", files_per_batch)
    return raise_price_alerts(
        lines,
        load_history(spark, data_dir),
        out_dir or create_scratch_folder(spark, "stream"),
    )


def stream_new_importer_products(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track incoming importer-product pairs that are absent from the history."""
    lines = stream_table(spark, data_dir, "report_lines", files_per_batch)
    return track_new_products(
        lines,
        load_history(spark, data_dir),
        out_dir or create_scratch_folder(spark, "stream"),
    )
