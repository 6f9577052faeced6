"""Explicit schemas, which keep codes as strings and avoid a schema inference job on every query."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# The fields of a report line, in source file order.
REPORT_SCHEMA = StructType(
    [
        StructField("adu", StringType()),
        StructField("destinacion", StringType()),
        StructField("num_item", IntegerType()),
        StructField("fecha", StringType()),
        StructField("nombre_importador", StringType()),
        StructField("medio_transporte", StringType()),
        StructField("unidad_medida", StringType()),
        StructField("cant_unidad_medida", DoubleType()),
        StructField("fob_unitario_usd", DoubleType()),
        StructField("fob_total_usd", DoubleType()),
        StructField("divisa", StringType()),
        StructField("pais_origen", StringType()),
        StructField("pais_procedencia", StringType()),
        StructField("pos_ncm", StringType()),
        StructField("arancel_concepto", StringType()),
        StructField("arancel_monto", DoubleType()),
    ]
)
REPORT_COLUMNS = tuple(REPORT_SCHEMA.fieldNames())

HISTORY_SCHEMA = StructType(
    [StructField("periodo", StringType()), *REPORT_SCHEMA.fields]
)
HISTORY_COLUMNS = tuple(HISTORY_SCHEMA.fieldNames())

# This sort order clusters each item's rows, so the history compresses and aggregates efficiently.
DECLARATION_ORDER = ("destinacion", "num_item", "arancel_concepto")
HISTORY_ORDER = ("periodo", *DECLARATION_ORDER)

TABLE_SCHEMAS = {
    "impo": HISTORY_SCHEMA,
    "report_lines": "file_path string, line_no bigint, line_text string, received_at timestamp",
    "importer_reviews": "review_id bigint, importer_name string, is_company boolean, reviewed_at timestamp",
    "listing_pages": "page_id bigint, fetched_at timestamp, page_url string, html string",
    "archive_members": "periodo string, member_no bigint, member_path string, size_bytes bigint",
    "watchlist_lines": "line_no bigint, line_text string",
    "code_labels": "code_kind string, code string, code_label string",
    "countries": (
        "country_code string, country_name string, iso3 string, map_name string, "
        "world_region string, origin_group string"
    ),
    "chapters": "chapter_no bigint, chapter_name string",
    "sectors": "first_chapter bigint, last_chapter bigint, sector_name string",
    "transport_modes": "mode_code string, mode_name string, mode_group string",
    "milestones": "milestone_date date, short_name string, long_name string",
}
