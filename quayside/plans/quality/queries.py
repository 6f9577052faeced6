"""Entry points that run each data quality check on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from quayside.plans.quality import consistency, vocabulary
from quayside.sources.tables import load_history, load_table


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the history's monthly coverage, including missing months and late-arriving rows."""
    return consistency.compute_monthly_coverage(load_history(spark, data_dir))


def item_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items whose field values differ across their tax rows."""
    return consistency.find_conflicting_items(load_history(spark, data_dir))


def declaration_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find declarations whose declared total does not reconcile with the sum of their items."""
    return consistency.find_unreconciled_declarations(load_history(spark, data_dir))


def repeated_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate items within each month and report their excess FOB."""
    return consistency.find_duplicate_items(load_history(spark, data_dir))


def re_reported_declarations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find declarations that appear in more than one month and flag changes in item count or value."""
    return consistency.find_re_reported_declarations(load_history(spark, data_dir))


def unmapped_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes in the history that are missing from the lookup tables."""
    return vocabulary.find_unmapped_codes(
        load_history(spark, data_dir), load_table(spark, data_dir, "code_labels")
    )


def origin_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each origin code to a name, map name, region and partner group."""
    countries = load_table(spark, data_dir, "countries")
    code_labels = load_table(spark, data_dir, "code_labels")
    return vocabulary.resolve_origin_codes(
        load_history(spark, data_dir), countries, code_labels
    )


def importer_name_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore any corrupted Ñ in each importer name and flag whether the name belongs to a company."""
    return vocabulary.profile_importer_names(load_history(spark, data_dir))
