"""Trade reports for the tariff codes on a watchlist. ``codes`` is the parsed watchlist throughout."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    left,
    length,
    lit,
    sort_array,
    when,
)

from quayside.functions.codes import ncm6, remove_dots
from quayside.functions.numbers import round_to_cents
from quayside.operators.items import (
    ITEM_KEY,
    MONTH_ITEM_KEY,
    OFFICE_ITEM_KEY,
    aggregate_items,
)
from quayside.operators.lookups import decode
from quayside.operators.ranking import descending_by
from quayside.sources.scratch import materialize
from quayside.sources.sinks import PublishedOutput, publish_csv
from quayside.sources.watchlist import require_codes

log = logging.getLogger(__name__)

DETAIL_NAME = "watchlist_items.csv"
SUMMARY_NAME = "watchlist_summary.csv"
CODE_LENGTHS = [2, 3, 4, 5, 6]


def filter_by_watchlist(rows: DataFrame, codes: DataFrame) -> DataFrame:
    """Add ``ncm6`` and keep rows where it equals a watchlist code. Shorter codes are not treated as prefixes."""
    return rows.withColumn("ncm6", ncm6()).join(
        codes, col("ncm6") == col("code"), "left_semi"
    )


def build_item_detail(
    history: DataFrame, codes: DataFrame, code_labels: DataFrame
) -> DataFrame:
    """Return watchlist items with labels and total taxes. Rows with different descriptive columns are not merged."""
    # Unit codes that share a label are equivalent, so look up the label before aggregating.
    rows = decode(
        filter_by_watchlist(history, codes),
        code_labels,
        "unit",
        "unidad_medida",
        "unit",
    )
    group_keys = (
        *OFFICE_ITEM_KEY,
        "pos_ncm",
        "fecha",
        "nombre_importador",
        "unit",
        "pais_origen",
        "pais_procedencia",
    )
    value_cols = ("cant_unidad_medida", "fob_total_usd", "divisa")
    return (
        aggregate_items(rows, group_keys, *value_cols, tax_usd=F.sum("arancel_monto"))
        .transform(decode, code_labels, "office", "adu", "office")
        .transform(decode, code_labels, "country", "pais_origen", "origin")
        .transform(decode, code_labels, "country", "pais_procedencia", "provenance")
        .select(
            ncm6().alias("ncm6"),
            "pos_ncm",
            "adu",
            "office",
            *ITEM_KEY,
            "fecha",
            "nombre_importador",
            "unit",
            col("cant_unidad_medida").alias("quantity"),
            col("fob_usd").alias("fob_item_usd"),
            col("fob_total_usd").alias("fob_declaration_usd"),
            "divisa",
            "pais_origen",
            "origin",
            "pais_procedencia",
            "provenance",
            "tax_usd",
        )
    )


def build_code_summary(history: DataFrame, codes: DataFrame) -> DataFrame:
    """Return the item count, importer count and FOB per watchlist code, including codes with no activity."""
    code_metrics = (
        aggregate_items(
            filter_by_watchlist(history, codes),
            (*ITEM_KEY, "ncm6"),
            "nombre_importador",
        )
        .groupBy("ncm6")
        .agg(
            count("*").alias("item_count"),
            count_distinct("nombre_importador").alias("importer_count"),
            round_to_cents(F.sum("fob_usd")).alias("fob_usd"),
        )
    )
    summary = (
        codes.toDF("ncm6")
        .join(code_metrics, "ncm6", "left")
        .fillna(0, ["item_count", "importer_count"])
    )
    return summary.withColumn("has_movement", col("item_count") > 0)


def compute_summary_totals(summary: DataFrame) -> DataFrame:
    """Return one row of watchlist totals: active and inactive code counts, item count and FOB."""
    return summary.agg(
        count("*").alias("code_count"),
        count_if("has_movement").alias("moved_count"),
        count_if(~col("has_movement")).alias("idle_count"),
        coalesce(F.sum("item_count"), lit(0)).alias("item_count"),
        round_to_cents(F.sum("fob_usd")).alias("fob_usd"),
    )


def match_tariff_prefixes(history: DataFrame, codes: DataFrame) -> DataFrame:
    """Return items whose tariff code starts with a watchlist code, so chapters and headings also match.

    Each item is exploded into its five candidate prefixes, which allows an equi-join regardless of watchlist size.
    """
    prefix_length = col("length")
    return (
        aggregate_items(history, MONTH_ITEM_KEY, "pos_ncm")
        .withColumn("digits", remove_dots())
        .withColumn("length", explode(lit(CODE_LENGTHS)))
        .filter(prefix_length <= length("digits"))
        .join(codes, left("digits", prefix_length) == col("code"), "left_semi")
        .groupBy(*MONTH_ITEM_KEY, "pos_ncm", "fob_usd")
        .agg(
            left(remove_dots(), F.max(prefix_length)).alias("longest_code"),
            count("*").alias("code_count"),
        )
    )


def export_item_detail(
    history: DataFrame, codes: DataFrame, code_labels: DataFrame, out_dir: str
) -> PublishedOutput:
    """Write the result of ``build_item_detail`` to a spreadsheet-compatible CSV, sorted by descending FOB."""
    require_codes(codes)
    detail = materialize(
        build_item_detail(history, codes, code_labels), "watched-items"
    )
    sorted_detail = detail.orderBy(*descending_by("fob_item_usd", *ITEM_KEY))
    path = publish_csv(sorted_detail, out_dir, DETAIL_NAME, byte_order_mark=True).path
    row_count, fob_usd = detail.agg(count("*"), F.sum("fob_item_usd")).first()
    log.info("Wrote %d items worth %.2f dollars to %s.", row_count, fob_usd or 0, path)
    return PublishedOutput(path, detail)


def export_code_summary(
    history: DataFrame, codes: DataFrame, out_dir: str
) -> PublishedOutput:
    """Write active codes to a spreadsheet-compatible CSV, sorted by descending FOB, and log the inactive codes."""
    require_codes(codes)
    summary = materialize(build_code_summary(history, codes), "watched-codes")
    active_summary = (
        summary.filter("has_movement")
        .drop("has_movement")
        .orderBy(*descending_by("fob_usd", "ncm6"))
    )
    path = publish_csv(active_summary, out_dir, SUMMARY_NAME, byte_order_mark=True).path
    # Codes have at most six digits, which bounds the size of the collected list.
    inactive_codes_agg = sort_array(
        collect_list(when(~col("has_movement"), col("ncm6")))
    )
    active_count, inactive_codes = summary.agg(
        count_if("has_movement"), inactive_codes_agg
    ).first()
    log.info(
        "%d codes had movement. These %d had none: %s",
        active_count,
        len(inactive_codes),
        ", ".join(inactive_codes),
    )
    return PublishedOutput(path, summary)
