"""Export queries over a data directory. Each returns its rows; ``out_dir`` defaults to a scratch folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayside.plans.exports import demo, extracts, watchlist
from quayside.plans.exports.month_table import export_month_table
from quayside.sources.history import Source, last_period
from quayside.sources.scratch import create_scratch_folder
from quayside.sources.tables import history_path, load_history, load_table
from quayside.sources.watchlist import load_watchlist


def importer_export(
    spark: SparkSession,
    data_dir: str,
    search: str = "compa_ia",
    tariff_prefix: str | None = "8504",
    out_dir: str | None = None,
) -> DataFrame:
    """Export all rows for importers matching ``search``, optionally filtered by tariff prefix."""
    out_dir = out_dir or create_scratch_folder(spark, "export")
    return extracts.export_importer(
        load_history(spark, data_dir), out_dir, search, tariff_prefix
    ).rows


def importer_matches(
    spark: SparkSession, data_dir: str, search: str = "compa_ia"
) -> DataFrame:
    """Return the importer names matching ``search``, with their row counts."""
    return extracts.count_matched_names(
        extracts.importer_rows(load_history(spark, data_dir), search)
    )


def tariff_prefix_export(
    spark: SparkSession, data_dir: str, prefix: str = "8504", out_dir: str | None = None
) -> DataFrame:
    """Export the full history of one tariff heading."""
    out_dir = out_dir or create_scratch_folder(spark, "export")
    return extracts.export_tariff(load_history(spark, data_dir), out_dir, prefix).rows


def public_demo_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export recent glove imports, excluding importers who may be private individuals."""
    return demo.publish_demo(
        spark, history_path(data_dir), out_dir or create_scratch_folder(spark, "export")
    ).rows


def demo_excluded_importers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 15 glove importers excluded from the public extract."""
    return demo.list_excluded_importers(
        load_history(spark, data_dir).filter(
            col("pos_ncm").startswith(demo.GLOVES_TARIFF_PREFIX)
        )
    )


def monthly_item_table(
    spark: SparkSession,
    data_dir: str,
    period: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Export one month of the history (default: the latest), with one row per item and codes replaced by labels."""
    source = Source(load_history(spark, data_dir))
    code_labels = load_table(spark, data_dir, "code_labels")
    period = period or last_period(spark, history_path(data_dir))
    return export_month_table(
        source, code_labels, out_dir or create_scratch_folder(spark, "export"), period
    ).rows


def watchlist_item_detail(
    spark: SparkSession,
    data_dir: str,
    watchlist_file: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Export every item whose tariff code is on the watchlist, with labels and total taxes."""
    codes = load_watchlist(spark, data_dir, watchlist_file)
    code_labels = load_table(spark, data_dir, "code_labels")
    out_dir = out_dir or create_scratch_folder(spark, "export")
    return watchlist.export_item_detail(
        load_history(spark, data_dir), codes, code_labels, out_dir
    ).rows


def watchlist_summary(
    spark: SparkSession,
    data_dir: str,
    watchlist_file: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Export trade totals per watchlist code. The returned rows also include codes with no activity."""
    codes = load_watchlist(spark, data_dir, watchlist_file)
    out_dir = out_dir or create_scratch_folder(spark, "export")
    return watchlist.export_code_summary(
        load_history(spark, data_dir), codes, out_dir
    ).rows


def watchlist_totals(
    spark: SparkSession, data_dir: str, watchlist_file: str | None = None
) -> DataFrame:
    """Return one row of watchlist totals: active and inactive code counts, item count and FOB."""
    codes = load_watchlist(spark, data_dir, watchlist_file)
    return watchlist.compute_summary_totals(
        watchlist.build_code_summary(load_history(spark, data_dir), codes)
    )


def watchlist_prefix_match(
    spark: SparkSession, data_dir: str, watchlist_file: str | None = None
) -> DataFrame:
    """Return the items whose tariff code starts with a watchlist code."""
    return watchlist.match_tariff_prefixes(
        load_history(spark, data_dir), load_watchlist(spark, data_dir, watchlist_file)
    )
