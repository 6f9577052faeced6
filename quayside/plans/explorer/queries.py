"""Query entry points that run the explorer views on a data directory. The default filters are examples."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quayside.plans.explorer import views
from quayside.plans.explorer.filters import NO_FILTERS, Filters, select_items
from quayside.plans.explorer.session import ExplorerSession
from quayside.plans.history.yearly import read_years
from quayside.sources.scratch import create_scratch_folder
from quayside.sources.tables import load_history

GLOVES = Filters(tariff_prefix="4015")
YEAR_2025 = Filters(first_period="202501", last_period="202512")
MEDICAL_GLOVES_2025 = Filters(
    tariff_prefix="4015.12", first_period="202501", last_period="202512"
)
ELECTRICAL_GOODS = Filters(
    importer="compañia",
    tariff_prefix="85",
    origin="372",
    offices=("002", "041", "075"),
    regime_types=("IC01", "IC06"),
    first_period="201901",
    last_period="202512",
)
CHAPTER_85_BY_DATE = Filters(
    tariff_prefix="85",
    regime_types=("IC01", "IC06"),
    first_period=date(2022, 3, 15),
    last_period=date(2025, 11, 1),
)


def explorer_session(
    spark: SparkSession,
    data_dir: str,
    filters: Filters = CHAPTER_85_BY_DATE,
    view: str = "overview",
    years: Collection[int] = (),
    edited_sql: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish a selection's SQL for editing and return ``view``. ``years`` selects which yearly files to read."""
    history = (
        read_years(spark, data_dir, years) if years else load_history(spark, data_dir)
    )
    session = ExplorerSession(history, filters, edited_sql)
    session.publish_sql(out_dir or create_scratch_folder(spark, "explorer"))
    return session.view(view)


def explorer_filtered_export(
    spark: SparkSession,
    data_dir: str,
    filters: Filters = ELECTRICAL_GOODS,
    out_dir: str | None = None,
) -> DataFrame:
    """Export up to 200,000 items matching the filters as CSV."""
    items_df = select_items(load_history(spark, data_dir), filters)
    return views.export_items(
        items_df, out_dir or create_scratch_folder(spark, "explorer")
    ).rows


def explorer_cards(
    spark: SparkSession, data_dir: str, filters: Filters = MEDICAL_GLOVES_2025
) -> DataFrame:
    """Return the KPIs for a selection, with the change from the previous period."""
    return views.build_kpi_cards(load_history(spark, data_dir), filters)


def explorer_evolution(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return monthly, quarterly and yearly series of FOB and of importer, declaration and item counts."""
    return views.evolution(select_items(load_history(spark, data_dir), filters))


def explorer_month_by_year(
    spark: SparkSession, data_dir: str, filters: Filters = GLOVES
) -> DataFrame:
    """Compare each calendar month across years."""
    return views.month_by_year(select_items(load_history(spark, data_dir), filters))


def explorer_rankings(
    spark: SparkSession, data_dir: str, filters: Filters = YEAR_2025
) -> DataFrame:
    """Return the top 15 importers and the top 15 tariff codes by FOB."""
    return views.rankings(select_items(load_history(spark, data_dir), filters))


def explorer_summaries(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return summary tables by month, by importer, and by year and importer."""
    return views.summaries(select_items(load_history(spark, data_dir), filters))
