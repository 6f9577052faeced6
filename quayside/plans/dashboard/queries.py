"""Query entry points for the dashboard's outputs and sheets.

Sheets are computed from the history in ``data_dir``. If ``stored_dir`` is given, they are computed from the dataset
that a previous build published there instead.
"""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from quayside.errors import JobError
from quayside.plans.dashboard import sheets
from quayside.plans.dashboard.dataset import (
    build_dashboard,
    publish_dataset,
    publish_figures,
    read_dataset,
    count_rows_by_month,
)
from quayside.plans.dashboard.facts import (
    ALL_DIMENSIONS,
    CHAPTER,
    COUNTRY,
    ORIGIN,
    SECTOR,
    TRANSPORT,
    Dimension,
    load_facts,
)
from quayside.plans.dashboard.pages import publish_pages
from quayside.plans.dashboard.restatement import (
    compare_datasets,
    prepare_restatement,
    restate,
)
from quayside.plans.dashboard.selection import (
    NO_SELECTION,
    build_filtered_sheets,
    build_selection_cards,
)
from quayside.sources.reports import parse_records
from quayside.sources.scratch import materialize, create_scratch_folder
from quayside.sources.tables import load_history, load_table

log = logging.getLogger(__name__)


def dashboard_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the dashboard dataset: FOB and item counts by month, chapter, origin and transport."""
    facts = load_facts(spark, data_dir, *ALL_DIMENSIONS)
    return publish_dataset(
        facts, out_dir or create_scratch_folder(spark, "dashboard")
    ).rows


def dashboard_run_figures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the summary figures for a dashboard build, by year and in total."""
    facts = materialize(load_facts(spark, data_dir, *ALL_DIMENSIONS), "dashboard-facts")
    monthly_counts_df = count_rows_by_month(load_history(spark, data_dir))
    return publish_figures(
        facts, monthly_counts_df, out_dir or create_scratch_folder(spark, "dashboard")
    ).rows


def dashboard_publish(
    spark: SparkSession,
    data_dir: str,
    stored_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Build the dataset unless ``stored_dir`` is given, publish all sheets, and return control totals per page."""
    out_dir = out_dir or create_scratch_folder(spark, "dashboard")
    if not stored_dir:
        build_dashboard(spark, data_dir, out_dir)
    return publish_pages(
        stored_dir or out_dir, load_table(spark, data_dir, "milestones"), out_dir
    )


def dashboard_restatement(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the reported months into the dataset (built on the first run) and return a before/after comparison."""
    out_dir = out_dir or create_scratch_folder(spark, "dashboard")
    prepare_restatement(spark, data_dir, out_dir)
    old_df = materialize(read_dataset(spark, out_dir), "old-dataset")
    return compare_datasets(
        old_df,
        restate(
            parse_records(load_table(spark, data_dir, "report_lines")),
            data_dir,
            out_dir,
        ),
    )


def dashboard_cross_filter(
    spark: SparkSession,
    data_dir: str,
    stored_dir: str | None = None,
    dimension: str = "origin",
    members: Collection[str] = ("Melxalia", "Zitavia"),
) -> DataFrame:
    """Return the monthly, transport and sector sheets for the selected origins or sectors (all if none is given)."""
    if dimension not in NO_SELECTION:
        raise JobError(
            f"A selection is made by {' or by '.join(NO_SELECTION)}, not by {dimension}."
        )
    facts = _get_facts(spark, data_dir, stored_dir, ORIGIN, SECTOR, TRANSPORT)
    facts = facts if stored_dir else materialize(facts, "dashboard-facts")
    cards = build_selection_cards(facts, dimension, members).first()
    log.info(
        "%s: %s billion dollars in the last twelve months, a relative change of %s.",
        *cards,
    )
    return build_filtered_sheets(facts, dimension, members)


def dashboard_kpis(
    spark: SparkSession, data_dir: str, stored_dir: str | None = None
) -> DataFrame:
    """Return recent imports, their relative change, the top origin and the top sector."""
    return sheets.kpis(_get_facts(spark, data_dir, stored_dir, ORIGIN, SECTOR))


def dashboard_monthly_evolution(
    spark: SparkSession, data_dir: str, stored_dir: str | None = None
) -> DataFrame:
    """Return monthly imports with their moving average, item counts and trade policy milestones."""
    return sheets.monthly_evolution(
        _get_facts(spark, data_dir, stored_dir),
        load_table(spark, data_dir, "milestones"),
    )


def dashboard_origin_evolution(
    spark: SparkSession, data_dir: str, stored_dir: str | None = None
) -> DataFrame:
    """Return monthly imports and their moving average for each selectable origin."""
    return sheets.origin_evolution(_get_facts(spark, data_dir, stored_dir, ORIGIN))


def dashboard_top_origins(
    spark: SparkSession, data_dir: str, stored_dir: str | None = None
) -> DataFrame:
    """Return the top twelve origins by FOB over the last twelve months."""
    return sheets.top_origins(_get_facts(spark, data_dir, stored_dir, ORIGIN))


def dashboard_top_sectors(
    spark: SparkSession, data_dir: str, stored_dir: str | None = None
) -> DataFrame:
    """Return the top seven sectors and their share, overall and within each origin."""
    return sheets.top_sectors(_get_facts(spark, data_dir, stored_dir, ORIGIN, SECTOR))


def dashboard_transport_ranking(
    spark: SparkSession, data_dir: str, stored_dir: str | None = None
) -> DataFrame:
    """Rank transport groups by their share of FOB over the last twelve months."""
    return sheets.transport_ranking(_get_facts(spark, data_dir, stored_dir, TRANSPORT))


def dashboard_origin_drilldown(
    spark: SparkSession, data_dir: str, stored_dir: str | None = None
) -> DataFrame:
    """Return the overview KPIs and transport mix for each selectable origin."""
    return sheets.origin_drilldown(
        _get_facts(spark, data_dir, stored_dir, ORIGIN, TRANSPORT)
    )


def dashboard_origin_map(
    spark: SparkSession, data_dir: str, stored_dir: str | None = None
) -> DataFrame:
    """Return recent FOB and share for each origin that can be plotted on a map."""
    return sheets.origin_map(_get_facts(spark, data_dir, stored_dir, COUNTRY))


def dashboard_winners_losers(
    spark: SparkSession, data_dir: str, stored_dir: str | None = None
) -> DataFrame:
    """Return the 14 origins whose share changed most since 2019."""
    return sheets.winners_losers(_get_facts(spark, data_dir, stored_dir, ORIGIN))


def dashboard_partner_share_by_year(
    spark: SparkSession, data_dir: str, stored_dir: str | None = None
) -> DataFrame:
    """Return each main trading partner's share of imports by year."""
    return sheets.partner_share_by_year(
        _get_facts(spark, data_dir, stored_dir, COUNTRY)
    )


def dashboard_selection_evolution(
    spark: SparkSession, data_dir: str, stored_dir: str | None = None
) -> DataFrame:
    """Return monthly FOB for each selectable origin and sector."""
    return sheets.selection_evolution(
        _get_facts(spark, data_dir, stored_dir, ORIGIN, SECTOR)
    )


def dashboard_product_tree(
    spark: SparkSession, data_dir: str, stored_dir: str | None = None
) -> DataFrame:
    """Return recent FOB and share by sector and chapter."""
    return sheets.product_tree(_get_facts(spark, data_dir, stored_dir, SECTOR, CHAPTER))


def dashboard_sector_by_partner(
    spark: SparkSession, data_dir: str, stored_dir: str | None = None
) -> DataFrame:
    """Return each partner group's share of imports in each of the top ten sectors."""
    return sheets.sector_by_partner(
        _get_facts(spark, data_dir, stored_dir, ORIGIN, SECTOR)
    )


def dashboard_chapter_changes(
    spark: SparkSession,
    data_dir: str,
    stored_dir: str | None = None,
    min_share: float = sheets.LARGE_CHAPTER_SHARE,
) -> DataFrame:
    """Compare the recent FOB of large chapters with the previous twelve months."""
    return sheets.chapter_changes(
        _get_facts(spark, data_dir, stored_dir, CHAPTER), min_share=min_share
    )


def dashboard_transport_by_year(
    spark: SparkSession, data_dir: str, stored_dir: str | None = None
) -> DataFrame:
    """Return each transport group's share of imports by year."""
    return sheets.transport_by_year(_get_facts(spark, data_dir, stored_dir, TRANSPORT))


def dashboard_region_by_transport(
    spark: SparkSession, data_dir: str, stored_dir: str | None = None
) -> DataFrame:
    """Return the transport mix of recent imports from each world region."""
    return sheets.region_by_transport(
        _get_facts(spark, data_dir, stored_dir, ORIGIN, TRANSPORT)
    )


def dashboard_calendar(
    spark: SparkSession, data_dir: str, stored_dir: str | None = None
) -> DataFrame:
    """Return a seasonality table with one row per year and one column per month."""
    return sheets.calendar(_get_facts(spark, data_dir, stored_dir))


def dashboard_value_per_item(
    spark: SparkSession, data_dir: str, stored_dir: str | None = None
) -> DataFrame:
    """Return mean FOB per recent item by transport group, excluding pipelines."""
    return sheets.value_per_item(_get_facts(spark, data_dir, stored_dir, TRANSPORT))


def dashboard_electricity_vs_fuels(
    spark: SparkSession, data_dir: str, stored_dir: str | None = None
) -> DataFrame:
    """Compare declared electricity with all other fuels by year, to show why it is excluded elsewhere."""
    return sheets.electricity_vs_fuels(_get_facts(spark, data_dir, stored_dir, SECTOR))


def _get_facts(
    spark: SparkSession, data_dir: str, stored_dir: str | None, *dimensions: Dimension
) -> DataFrame:
    return (
        read_dataset(spark, stored_dir)
        if stored_dir
        else load_facts(spark, data_dir, *dimensions)
    )
