"""Export one month as a human-readable table with one row per item and codes replaced by labels."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trim

from quayside.errors import JobError
from quayside.functions.codes import regime_type
from quayside.functions.periods import validate_period, month_start
from quayside.operators.items import OFFICE_ITEM_KEY, aggregate_items
from quayside.operators.lookups import decode
from quayside.operators.ranking import sort_with_salt
from quayside.sources.history import Source
from quayside.sources.sinks import PublishedOutput, publish_parquet

log = logging.getLogger(__name__)


def export_month_table(
    source: Source, code_labels: DataFrame, out_dir: str, period: str | None = None
) -> PublishedOutput:
    """Write the items for ``period`` (default: the latest month) to Parquet named after the month."""
    if period and source.period:
        raise JobError(
            f"The source is the monthly file of {source.period}; a month can be chosen only in the history."
        )
    period = (
        validate_period(period)
        if period
        else source.period or source.rows.agg(F.max("periodo")).first()[0]
    )
    labelled_items = build_labelled_items(
        source.rows.filter(col("periodo") == period), code_labels
    )
    output = publish_parquet(
        sort_with_salt(labelled_items, "declaration"),
        out_dir,
        f"items_{period or 'empty'}.parquet",
    )
    log.info("Wrote %d items to %s.", output.rows.count(), output.path)
    return output


def build_labelled_items(rows: DataFrame, code_labels: DataFrame) -> DataFrame:
    value_cols = (
        "fecha",
        "medio_transporte",
        "unidad_medida",
        "cant_unidad_medida",
        "pais_origen",
    )
    return (
        aggregate_items(
            rows.withColumn("importer", trim("nombre_importador")),
            OFFICE_ITEM_KEY,
            *value_cols,
            "importer",
        )
        .transform(
            decode, code_labels, "transport", "medio_transporte", "transport", trim=True
        )
        .transform(decode, code_labels, "unit", "unidad_medida", "unit")
        .transform(decode, code_labels, "country", "pais_origen", "origin")
        .transform(decode, code_labels, "office", "adu", "office")
        .select(
            "importer",
            col("destinacion").alias("declaration"),
            regime_type().alias("regime_type"),
            month_start(trim("fecha")).alias("month_start"),
            "transport",
            "unit",
            col("cant_unidad_medida").alias("quantity"),
            "fob_usd",
            "origin",
            "office",
        )
    )
