"""Resolve codes to names using lookup tables.

None of these joins uses a broadcast hint. Spark broadcasts a lookup table if its stored size is within
``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise. Callers aggregate by code first where possible.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    format_string,
    lit,
    sequence,
    when,
)

from quayside.functions.text import title_case

# Fallback labels for codes missing from the curated tables.
OTHER = "Otros"
UNKNOWN_CHAPTER = "Sin dato"
UNKNOWN_ORIGIN = "Sin Dato"
FREE_ZONES = "Zonas francas"
SPECIAL_AREAS = "Áreas especiales"
REST_OF_WORLD = "Resto del mundo"
UNKNOWN_MODE = "Sin informar"
OTHER_MODES = "Otras y sin informar"

FREE_ZONE_PATTERN = r"^(ZF|Z\.F)"
LAST_CHAPTER = 99


def decode(
    rows: DataFrame,
    code_labels: DataFrame,
    kind: str,
    column: str,
    name: str,
    trim: bool = False,
) -> DataFrame:
    """Add the official label of ``column`` as ``name``, falling back to the raw code if it has no label."""
    lookup_df = (
        code_labels.filter(col("code_kind") == kind)
        .select("code", "code_label")
        .toDF("book_code", name)
    )
    joined_df = rows.join(
        lookup_df, (F.trim(column) if trim else col(column)) == col("book_code"), "left"
    )
    return joined_df.withColumn(name, coalesce(name, column)).drop("book_code")


def with_country(rows: DataFrame, countries: DataFrame) -> DataFrame:
    """Add the curated ``origin``, ``iso3``, ``map_name``, ``world_region`` and ``origin_group`` for ``origin_code``.

    All are null for codes missing from ``countries``.
    """
    lookup_df = countries.withColumnsRenamed(
        {"country_code": "origin_code", "country_name": "origin"}
    )
    return rows.join(lookup_df, "origin_code", "left")


def with_origin(
    rows: DataFrame, countries: DataFrame, code_labels: DataFrame
) -> DataFrame:
    """Add the ``with_country`` columns, resolving unmatched codes to a free zone or to their official label.

    ``resolved_by`` records how each code was resolved.
    """
    label = F.trim("code_label")
    is_free_zone = label.rlike(FREE_ZONE_PATTERN)
    fallback_labels = code_labels.filter(col("code_kind") == "country").select(
        col("code").alias("origin_code"),
        when(is_free_zone, FREE_ZONES).otherwise(title_case(label)).alias("label_name"),
        when(is_free_zone, SPECIAL_AREAS).alias("label_area"),
        when(is_free_zone, "zone").otherwise("label").alias("label_kind"),
    )
    curated_match = when(col("origin").isNotNull(), "listed")
    return (
        with_country(rows, countries)
        .join(fallback_labels, "origin_code", "left")
        .select(
            *rows.columns,
            coalesce("origin", "label_name", lit(UNKNOWN_ORIGIN)).alias("origin"),
            "iso3",
            "map_name",
            coalesce("world_region", "label_area", lit(OTHER)).alias("world_region"),
            coalesce("origin_group", "label_area", lit(REST_OF_WORLD)).alias(
                "origin_group"
            ),
            coalesce(curated_match, "label_kind", lit("none")).alias("resolved_by"),
        )
    )


def with_chapter(rows: DataFrame, chapters: DataFrame) -> DataFrame:
    """Add the name of ``chapter_code`` as ``chapter``."""
    chapter_no = col("chapter_no")
    lookup_df = chapters.filter(chapter_no >= 0).select(
        _format_chapter_code(chapter_no).alias("chapter_code"), "chapter_name"
    )
    fallback_name = when(col("chapter_code").rlike("^[0-9]{2}"), OTHER).otherwise(
        UNKNOWN_CHAPTER
    )
    name = coalesce("chapter_name", fallback_name).alias("chapter")
    return rows.join(lookup_df, "chapter_code", "left").select(*rows.columns, name)


def expand_chapter_ranges(sectors: DataFrame) -> DataFrame:
    """Explode chapter ranges to one row per chapter (at most 100), turning a range join into an equi-join."""
    chapter_no = col("chapter_no")
    return (
        sectors.withColumn("chapter_no", explode(sequence(lit(0), lit(LAST_CHAPTER))))
        .filter(chapter_no.between(col("first_chapter"), col("last_chapter")))
        .select(_format_chapter_code(chapter_no).alias("chapter_code"), "sector_name")
    )


def with_sector(rows: DataFrame, sectors: DataFrame) -> DataFrame:
    """Add the ``sector`` whose chapter range contains ``chapter_code``."""
    name = coalesce("sector_name", lit(OTHER)).alias("sector")
    return rows.join(expand_chapter_ranges(sectors), "chapter_code", "left").select(
        *rows.columns, name
    )


def with_transport(rows: DataFrame, transport_modes: DataFrame) -> DataFrame:
    """Add ``mode_name`` and ``mode_group`` for ``transport_code``."""
    return rows.join(
        transport_modes, col("transport_code") == col("mode_code"), "left"
    ).select(
        *rows.columns,
        coalesce("mode_name", lit(UNKNOWN_MODE)).alias("mode_name"),
        coalesce("mode_group", lit(OTHER_MODES)).alias("mode_group"),
    )


def _format_chapter_code(chapter_no: Column) -> Column:
    return format_string("%02d", chapter_no)
