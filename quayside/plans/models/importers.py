"""Entity resolution for importer names, and product similarity between importers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    min_by,
    sha1,
    struct,
    unhex,
)

from quayside.functions.codes import ncm6
from quayside.functions.names import match_form
from quayside.functions.numbers import whole_dollars
from quayside.operators.components import connected_components
from quayside.operators.items import ITEM_KEY, aggregate_items
from quayside.operators.joins import join_aggregate
from quayside.operators.ranking import descending_by, rank_top_n
from quayside.operators.similarity import find_similar_sets
from quayside.operators.spelling import build_one_edit_edges
from quayside.sources.scratch import materialize

# In shorter names, a one-character difference is more likely a different importer than a typo.
MIN_TYPO_LENGTH = 10


def cluster_importer_names(history: DataFrame) -> DataFrame:
    """Cluster names that differ in case, spacing or punctuation, or are linked by a chain of single-edit typos.

    Each cluster's ``canonical_name`` is the spelling with the most rows.
    """
    names = (
        history.groupBy(col("nombre_importador").alias("importer"))
        .agg(count("*").alias("row_count"))
        .dropna()
    )
    names = names.withColumn("form", match_form("importer")).withColumn(
        "node", unhex(sha1("form"))
    )
    names = materialize(names, "names")
    fuzzy_candidates = (
        names.filter(length("form") >= MIN_TYPO_LENGTH)
        .select("node", "form")
        .distinct()
    )
    components = connected_components(
        build_one_edit_edges(fuzzy_candidates, "node", "form")
    )
    members = names.join(components, "node", "left").withColumn(
        "cluster", coalesce("component", "node")
    )
    clusters = members.groupBy("cluster").agg(
        min_by("importer", struct(-col("row_count"), "importer")).alias(
            "canonical_name"
        ),
        count("*").alias("cluster_size"),
    )
    resolved_names = join_aggregate(members, clusters, ["cluster"])
    return resolved_names.select(
        "importer", "canonical_name", "cluster_size", "row_count"
    )


def rank_merged_importers(history: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top importers by FOB after merging spellings. Totals are aggregated per spelling before the join."""
    spelling_totals = (
        aggregate_items(
            history.withColumn("importer", col("nombre_importador")),
            ITEM_KEY,
            "importer",
        )
        .groupBy("importer")
        .agg(F.sum("fob_usd").alias("fob_usd"), count("*").alias("item_count"))
    )
    importer_totals = (
        spelling_totals.join(cluster_importer_names(history), "importer")
        .groupBy(
            col("canonical_name").alias("importer"),
            col("cluster_size").alias("spelling_count"),
        )
        .agg(
            whole_dollars(F.sum("fob_usd")).alias("fob_usd"),
            F.sum("item_count").alias("item_count"),
        )
    )
    return rank_top_n(importer_totals, descending_by("fob_usd", "importer"), limit)


def find_similar_importers(
    history: DataFrame, threshold: float = 0.5, min_products: int = 5
) -> DataFrame:
    """Return all importer pairs whose product sets have a Jaccard similarity of at least ``threshold``."""
    purchases = history.select("nombre_importador", ncm6().alias("ncm6"))
    pairs = find_similar_sets(
        purchases, "nombre_importador", "ncm6", threshold, min_products
    )
    return pairs.withColumnsRenamed({"owner_a": "importer_a", "owner_b": "importer_b"})
