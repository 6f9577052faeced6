"""Update the history from the publisher's listing pages and archives in one unattended run."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, when

from quayside.functions.periods import is_valid_period
from quayside.operators.months import collect_periods
from quayside.plans.history.maintenance import update_history
from quayside.plans.history.outline import summarise_load
from quayside.plans.ingest.convert import iter_month_batches
from quayside.plans.ingest.discovery import PeriodFilter, get_published_periods
from quayside.plans.ingest.unpack import WARNING_MESSAGES, unpack_archives
from quayside.sources.history import has_history, get_history_table, last_period
from quayside.sources.scratch import (
    materialize,
    create_scratch_folder,
    temporary_scratch,
)

log = logging.getLogger(__name__)


def update_from_archives(
    pages_df: DataFrame,
    archive_dir: str,
    history_path: str,
    keep_reports_in: str | None = None,
) -> DataFrame:
    """Load the published months after the last loaded period, or all of them if there is no history.

    Only the archives for those months are opened. They are extracted and appended in batches, so a restart resumes
    after the last appended month. Extracted reports are deleted after each batch unless ``keep_reports_in`` is set.

    Returns each published ``periodo`` with its ``row_count`` and ``declaration_count`` in the history, and its
    ``outcome``: ``old``, ``loaded``, ``no_archive`` or ``no_report`` (which includes corrupt archives). The last two
    also log a warning.
    """
    spark = pages_df.sparkSession
    published_df = materialize(get_published_periods(pages_df), "published-months")
    last_loaded = (
        has_history(spark, history_path) and last_period(spark, history_path)
    ) or ""
    is_loadable = {}
    for batch in iter_month_batches(
        [period for period in collect_periods(published_df) if period > last_loaded]
    ):
        with temporary_scratch():
            reports_dir = keep_reports_in or create_scratch_folder(spark, "reports")
            is_loadable |= _extract_monthly_archives(
                spark, archive_dir, reports_dir, batch
            )
            if loadable_periods := [
                period for period in batch if is_loadable.get(period)
            ]:
                update_history(
                    spark,
                    reports_dir,
                    history_path,
                    PeriodFilter(only=loadable_periods),
                )
    outcome = (
        when(col("periodo") <= last_loaded, "old")
        .when(~col("periodo").isin(list(is_loadable)), "no_archive")
        .when(col("periodo").isin(list(filter(is_loadable.get, is_loadable))), "loaded")
        .otherwise("no_report")
    )
    counts_df = summarise_load(get_history_table(spark, history_path).read()).select(
        "periodo", "row_count", "declaration_count"
    )
    return (
        published_df.withColumn("outcome", outcome)
        .join(counts_df, "periodo", "left")
        .fillna(0)
    )


def _extract_monthly_archives(
    spark: SparkSession, archive_dir: str, reports_dir: str, periods: Collection[str]
) -> dict[str, bool]:
    """Extract the reports and return whether each month that has archives can be loaded.

    To prevent partial loads, every archive of the month must yield a report.
    """
    is_valid = ~col("outcome").isin(*WARNING_MESSAGES) & is_valid_period("periodo")
    outcomes_df = unpack_archives(spark, archive_dir, reports_dir, periods)
    is_loadable = dict(outcomes_df.groupBy("periodo").agg(bool_and(is_valid)).collect())
    for period in sorted(set(periods) - is_loadable.keys()):
        log.warning("%s is published, but its archive is missing.", period)
    return is_loadable
