"""Aggregate the history into dashboard facts: FOB and item counts by month, product, origin and transport.

The history is shuffled once, to aggregate it to item level. Later steps operate on totals by month and code, with
labels joined from lookup tables, so the fact table stays small regardless of the size of the history.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, trim, when

from quayside.functions.codes import chapter_code, is_electricity
from quayside.functions.periods import month_index, month_start, extract_year
from quayside.operators.items import OFFICE_ITEM_KEY, aggregate_items
from quayside.operators.lookups import (
    with_chapter,
    with_country,
    with_origin,
    with_sector,
    with_transport,
)
from quayside.sources.history import get_history_table, last_period, read_history
from quayside.sources.tables import history_path, load_table

# The first year published without gaps. It is the start of the fact table and the baseline for share comparisons.
BASE_YEAR = 2019
FIRST_PERIOD = f"{BASE_YEAR}01"
WINDOW_MONTHS = 12


@dataclass(frozen=True)
class Dimension:
    """A fact table dimension: the ``code`` derived from an item's ``field``, and the lookup tables for its labels."""

    code: str
    field: str
    to_code: Callable[[str], Column]
    tables: tuple[str, ...]
    add_names: Callable[..., DataFrame]


SECTOR = Dimension("chapter_code", "pos_ncm", chapter_code, ("sectors",), with_sector)
CHAPTER = Dimension(
    "chapter_code", "pos_ncm", chapter_code, ("chapters",), with_chapter
)
COUNTRY = Dimension("origin_code", "pais_origen", trim, ("countries",), with_country)
ORIGIN = Dimension(
    "origin_code", "pais_origen", trim, ("countries", "code_labels"), with_origin
)
TRANSPORT = Dimension(
    "transport_code", "medio_transporte", trim, ("transport_modes",), with_transport
)
ALL_DIMENSIONS = (SECTOR, CHAPTER, ORIGIN, TRANSPORT)


def load_facts(
    spark: SparkSession,
    data_dir: str,
    *dimensions: Dimension,
    source: str | None = None,
) -> DataFrame:
    """Load the facts for ``data_dir`` and join the labels for ``dimensions``, reading only the required columns.

    ``source`` is an optional path to a compact history to read instead of the history in ``data_dir``.
    """
    facts = summarise_stored(
        spark, source or history_path(data_dir), *dimensions, is_compact=bool(source)
    )
    for dimension in dimensions:
        facts = dimension.add_names(
            facts, *(load_table(spark, data_dir, table) for table in dimension.tables)
        )
    return facts


def summarise_stored(
    spark: SparkSession, path: str, *dimensions: Dimension, is_compact: bool = False
) -> DataFrame:
    """Run ``summarise_items`` on a stored history. A maintained table provides its latest period without a scan."""
    latest_period = (
        last_period(spark, path) if get_history_table(spark, path).exists() else None
    )
    return summarise_items(
        read_history(spark, path),
        *dimensions,
        last=latest_period,
        is_compact=is_compact,
    )


def summarise_items(
    history: DataFrame,
    *dimensions: Dimension,
    last: str | None = None,
    is_compact: bool = False,
) -> DataFrame:
    """Aggregate items with a non-null FOB by ``month_start`` and the codes of ``dimensions``.

    Electricity is reported in ``electricity_usd`` and ``electricity_items``, and all other items in ``fob_usd`` and
    ``item_count``. ``fob_usd`` is also copied to the column of each comparison period it falls in: the twelve months
    ending at ``last`` (the history's latest period), the previous twelve months, or the base year. A measure with no
    matching items is null.
    """
    history_df = history.filter(col("periodo") >= FIRST_PERIOD).withColumn(
        "month", col("periodo").cast("int")
    )
    code_cols = {
        dimension.code: dimension.to_code(dimension.field) for dimension in dimensions
    }
    fields = sorted(
        {"month", "pos_ncm", *(dimension.field for dimension in dimensions)}
    )
    fob = col("fob_usd")
    is_electricity_item = is_electricity()
    totals_df = (
        aggregate_items(history_df, OFFICE_ITEM_KEY, *fields, is_compact=is_compact)
        .filter(fob.isNotNull())
        .groupBy("month", *(code.alias(name) for name, code in code_cols.items()))
        .agg(
            F.sum(when(~is_electricity_item, fob)).alias("fob_usd"),
            F.sum(when(~is_electricity_item, 1)).alias("item_count"),
            F.sum(when(is_electricity_item, fob)).alias("electricity_usd"),
            F.sum(when(is_electricity_item, 1)).alias("electricity_items"),
        )
    )
    period = col("month").cast("string")
    end_index = (
        month_index(lit(last))
        if last
        else history_df.agg(month_index(F.max("month").cast("string"))).scalar()
    )
    window_offset = floor((end_index - month_index(period)) / WINDOW_MONTHS)
    period_cols = {
        "month_start": month_start(period),
        "fob_recent_usd": when(col("windows_back") == 0, fob),
        "fob_previous_usd": when(col("windows_back") == 1, fob),
        "fob_2019_usd": when(extract_year(period) == BASE_YEAR, fob),
    }
    return (
        totals_df.withColumn("windows_back", window_offset)
        .withColumns(period_cols)
        .drop("month", "windows_back")
    )
