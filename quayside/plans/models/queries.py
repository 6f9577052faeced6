"""Entry points that train and apply each model on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from quayside.plans.models.companies import classify_names
from quayside.plans.models.forecast import forecast_sectors
from quayside.plans.models.importers import (
    find_similar_importers,
    cluster_importer_names,
    rank_merged_importers,
)
from quayside.plans.models.segments import segment_importers
from quayside.plans.models.transport import impute_transport
from quayside.plans.models.values import score_items
from quayside.sources.tables import load_history, load_table


def importer_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling of an importer's name to its canonical name."""
    return cluster_importer_names(load_history(spark, data_dir))


def merged_top_importers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 importers by FOB, aggregated across all spellings of each name."""
    return rank_merged_importers(load_history(spark, data_dir))


def similar_importers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of importers that buy largely the same products."""
    return find_similar_importers(load_history(spark, data_dir))


def importer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster importers into eight segments by the sector mix of their purchases."""
    return segment_importers(
        load_history(spark, data_dir), load_table(spark, data_dir, "sectors")
    )


def company_name_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each importer name belongs to a company, using manual reviews as labels."""
    return classify_names(
        load_history(spark, data_dir), load_table(spark, data_dir, "importer_reviews")
    )


def transport_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the transport code for declarations that lack one and for a holdout set of recent declarations."""
    return impute_transport(
        load_history(spark, data_dir), load_table(spark, data_dir, "transport_modes")
    )


def item_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the expected value of each recent item to detect under- and overvaluation."""
    return score_items(load_history(spark, data_dir))


def sector_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each sector's monthly imports for the next year, with a backtest on the last twelve months."""
    return forecast_sectors(
        load_history(spark, data_dir), load_table(spark, data_dir, "sectors")
    )
