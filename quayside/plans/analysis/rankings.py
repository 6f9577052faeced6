"""Rankings of importers, tariff codes and origins, plus importer search."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from quayside.functions.codes import ncm6
from quayside.functions.numbers import round_to_cents, whole_dollars
from quayside.functions.periods import extract_year
from quayside.functions.text import contains_pattern
from quayside.operators.items import (
    IMPORTER_ITEM_KEY,
    ITEM_KEY,
    MONTH_ITEM_KEY,
    aggregate_items,
)
from quayside.operators.lookups import decode
from quayside.operators.months import filter_by_month_range
from quayside.operators.ranking import (
    ascending,
    descending_by,
    top_per_group,
    rank_top_n,
)


def rank_importers(history: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top importers by FOB, counting each item once."""
    items = aggregate_items(history, IMPORTER_ITEM_KEY)
    return _rank_by_fob(
        items.withColumnRenamed("nombre_importador", "importer"), "importer", limit
    )


def rank_importers_in_tariff(
    history: DataFrame, prefix: str, limit: int = 20
) -> DataFrame:
    """Return the top importers by FOB for tariff codes that start with ``prefix``."""
    filtered = history.filter(col("pos_ncm").startswith(prefix))
    items = aggregate_items(
        filtered.withColumn("importer", col("nombre_importador")), ITEM_KEY, "importer"
    )
    return _rank_by_fob(items, "importer", limit)


def rank_tariffs(history: DataFrame, year: int, limit: int = 20) -> DataFrame:
    """Return the top tariff codes by FOB for the given year."""
    items = aggregate_items(
        filter_by_month_range(history, f"{year}01", f"{year}12"), ITEM_KEY, "pos_ncm"
    )
    return _rank_by_fob(items, "pos_ncm", limit)


def rank_origins(
    history: DataFrame, code_labels: DataFrame, limit: int = 15
) -> DataFrame:
    """Return the top origins by row count, combining codes that share a label."""
    code_counts = history.groupBy("pais_origen").count()
    by_origin = decode(
        code_counts, code_labels, "country", "pais_origen", "origin"
    ).groupBy("origin")
    return rank_top_n(
        by_origin.agg(F.sum("count").alias("row_count")),
        descending_by("row_count", "origin"),
        limit,
    )


def rank_market_leaders(history: DataFrame, limit: int = 3) -> DataFrame:
    """Return the top importers by FOB for each product and year.

    ``concentration`` is the Herfindahl-Hirschman index: the sum of the squared shares of all importers.
    """
    market_key = ["ncm6", "year_no"]
    fob = col("fob_usd")
    total_fob = F.sum("fob_usd")
    importer_totals = (
        aggregate_items(
            history.withColumn("importer", col("nombre_importador")),
            MONTH_ITEM_KEY,
            "pos_ncm",
            "importer",
        )
        .filter(fob > 0)
        .dropna(subset=["pos_ncm", "importer"])
        .groupBy(
            ncm6().alias("ncm6"), extract_year("periodo").alias("year_no"), "importer"
        )
        .agg(round_to_cents(total_fob).alias("fob_usd"))
    )
    # Aggregate and join, because a window would shuffle all of a market's importers into a single task.
    market_stats = importer_totals.groupBy(*market_key).agg(
        total_fob.alias("market_usd"),
        count("*").alias("importer_count"),
        try_divide(F.sum(fob * fob), total_fob * total_fob).alias("concentration"),
    )
    share = try_divide(fob, "market_usd").alias("fob_share")
    leaders = top_per_group(
        importer_totals, market_key, descending_by("fob_usd", "importer"), limit
    ).join(market_stats, market_key)
    return leaders.select(
        *market_key,
        "rank_no",
        "importer",
        "fob_usd",
        share,
        "importer_count",
        "concentration",
    )


def search_importer(history: DataFrame, search: str, limit: int = 20) -> DataFrame:
    """Return the earliest rows whose importer name contains ``search``."""
    output_columns = (
        *MONTH_ITEM_KEY,
        "nombre_importador",
        "pos_ncm",
        "fob_unitario_usd",
    )
    matches = history.filter(contains_pattern("nombre_importador", search)).select(
        *output_columns
    )
    return matches.orderBy(*ascending(*output_columns)).limit(limit)


def _rank_by_fob(items: DataFrame, group_column: str, limit: int) -> DataFrame:
    fob = whole_dollars(F.sum("fob_usd"))
    totals = items.groupBy(group_column).agg(
        fob.alias("fob_usd"), count("*").alias("item_count")
    )
    return rank_top_n(totals, descending_by("fob_usd", group_column), limit)
