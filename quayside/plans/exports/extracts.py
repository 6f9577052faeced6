"""Export full history rows filtered by importer or tariff code."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from quayside.functions.text import contains_pattern, starts_with_pattern
from quayside.operators.ranking import descending_by, sort_with_salt
from quayside.sources.schema import DECLARATION_ORDER
from quayside.sources.scratch import materialize
from quayside.sources.sinks import (
    PublishedOutput,
    sanitize_file_name_part,
    publish_csv,
    publish_parquet,
)

log = logging.getLogger(__name__)

# Spreadsheet row limit, excluding the header.
SPREADSHEET_ROWS = 1_048_575


@dataclass(frozen=True)
class ImporterExport(PublishedOutput):
    """The exported rows, their count, and the ``count_matched_names`` output written alongside them."""

    row_count: int
    names: PublishedOutput

    @property
    def fits_spreadsheet(self) -> bool:
        return self.row_count <= SPREADSHEET_ROWS


def importer_rows(
    history: DataFrame, search: str, tariff_prefix: str | None = None
) -> DataFrame:
    """Return rows whose importer name contains ``search``. Both filters accept the wildcards ``_`` and ``%``."""
    rows = (
        history.filter(starts_with_pattern("pos_ncm", tariff_prefix))
        if tariff_prefix
        else history
    )
    return rows.filter(contains_pattern("nombre_importador", search))


def count_matched_names(rows: DataFrame) -> DataFrame:
    """Count rows per importer name, highest first, to verify that a search matched the intended importer."""
    name_counts = rows.groupBy(col("nombre_importador").alias("importer")).agg(
        count("*").alias("row_count")
    )
    return name_counts.orderBy(*descending_by("row_count", "importer"))


def export_importer(
    history: DataFrame, out_dir: str, search: str, tariff_prefix: str | None = None
) -> ImporterExport:
    """Write the matching rows and importer names to CSV files named after the search, scanning the history once."""
    rows = materialize(importer_rows(history, search, tariff_prefix), "importer-rows")
    file_stem = f"impo_{sanitize_file_name_part(search)}" + (
        f"_ncm{sanitize_file_name_part(tariff_prefix)}" if tariff_prefix else ""
    )
    path = publish_csv(
        sort_with_salt(rows, *DECLARATION_ORDER), out_dir, f"{file_stem}.csv"
    ).path
    names_output = publish_csv(
        count_matched_names(rows), out_dir, f"{file_stem}.names.csv"
    )
    export = ImporterExport(path, rows, rows.count(), names_output)
    log.info("Wrote %d rows to %s.", export.row_count, path)
    if not export.fits_spreadsheet:
        log.warning(
            "%d rows are more than the %d that fit in a spreadsheet.",
            export.row_count,
            SPREADSHEET_ROWS,
        )
    return export


def export_tariff(history: DataFrame, out_dir: str, prefix: str) -> PublishedOutput:
    """Write rows whose tariff code starts with ``prefix`` to Parquet named after the prefix, without a shuffle."""
    rows = history.filter(col("pos_ncm").startswith(prefix))
    return publish_parquet(
        rows, out_dir, f"impo_ncm{sanitize_file_name_part(prefix)}.parquet"
    )
