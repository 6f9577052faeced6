"""Publish the sheets of the five dashboard pages from the stored dataset, without reading the history."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_distinct, expr, lit

from quayside.errors import JobError
from quayside.functions.text import dotted_thousands
from quayside.plans.dashboard import sheets
from quayside.plans.dashboard.dataset import read_dataset, read_figures, span_text
from quayside.sources import files
from quayside.sources.sinks import COMPRESSION, publish_json

PAGES_FOLDER = "dashboard_pages"
CAPTIONS = "captions.json"
# A single sheet is too small to saturate the cluster, so several are written concurrently.
MAX_CONCURRENT_SHEETS = 6


@dataclass(frozen=True)
class Page:
    """A page's ``sheets``, plus the row filter, grouping expressions and FOB column for its control totals."""

    sheets: tuple[Callable[..., DataFrame], ...]
    groups: tuple[str, ...]
    rows: str = "fob_usd IS NOT NULL"
    fob: str = "fob_usd"


PAGES = {
    "overview": Page(
        (
            sheets.kpis,
            sheets.monthly_evolution,
            sheets.top_origins,
            sheets.top_sectors,
            sheets.transport_ranking,
            sheets.origin_evolution,
            sheets.origin_drilldown,
        ),
        groups=("month_start",),
    ),
    "origins": Page(
        (
            sheets.origin_map,
            sheets.winners_losers,
            sheets.partner_share_by_year,
            sheets.selection_evolution,
        ),
        groups=("map_name",),
        rows="fob_usd IS NOT NULL AND map_name IS NOT NULL",
    ),
    "products": Page(
        (
            sheets.product_tree,
            sheets.sector_by_partner,
            sheets.chapter_changes,
            sheets.selection_evolution,
        ),
        groups=("sector",),
        rows="fob_recent_usd IS NOT NULL",
    ),
    "logistics": Page(
        (
            sheets.transport_by_year,
            sheets.region_by_transport,
            sheets.calendar,
            sheets.value_per_item,
        ),
        groups=("year(month_start)", "mode_group"),
    ),
    "method": Page(
        (sheets.electricity_vs_fuels, sheets.monthly_evolution),
        groups=("year(month_start)",),
        rows="electricity_usd IS NOT NULL",
        fob="electricity_usd",
    ),
}


def publish_pages(stored_dir: str, milestones: DataFrame, out_dir: str) -> DataFrame:
    """Write ``<page>/<sheet>`` as Parquet and the captions as JSON, and return one row of control totals per page.

    The output is staged and replaces all previously published pages together, only if no sheet is missing.
    """
    spark = milestones.sparkSession
    dataset = read_dataset(spark, stored_dir)
    figures = read_figures(spark, stored_dir)
    sheet_kwargs = {
        sheets.monthly_evolution: {"milestones": milestones},
        sheets.chapter_changes: {"min_share": sheets.LARGE_CHAPTER_SHARE},
    }
    sheets_by_path = {
        f"{name}/{sheet.__name__}": sheet
        for name, page in PAGES.items()
        for sheet in page.sheets
    }
    with files.staging(spark, out_dir) as stage:
        staged_pages = stage.child(PAGES_FOLDER)
        sheet_dfs = (
            sheet(dataset, **sheet_kwargs.get(sheet, {}))
            for sheet in sheets_by_path.values()
        )
        with ThreadPoolExecutor(MAX_CONCURRENT_SHEETS) as pool:
            list(
                pool.map(
                    _write_sheet,
                    sheet_dfs,
                    (staged_pages.child(path).path for path in sheets_by_path),
                )
            )
        if missing := [
            path
            for path in sheets_by_path
            if not files.has_content(spark, staged_pages.child(path).path)
        ]:
            raise JobError(
                f"The dashboard lacks these sheets and was not published: {', '.join(missing)}"
            )
        publish_json(spark, figures["captions"], staged_pages.path, CAPTIONS)
        staged_pages.publish(out_dir, PAGES_FOLDER)
    return reduce(
        DataFrame.union,
        (
            _compute_control_totals(dataset, figures, name, page)
            for name, page in PAGES.items()
        ),
    )


def _write_sheet(rows: DataFrame, path: str) -> None:
    rows.write.parquet(path, compression=COMPRESSION)


def _compute_control_totals(
    dataset: DataFrame, figures: dict, name: str, page: Page
) -> DataFrame:
    # The dataset has the value of electricity but not its item count, which is only available in the build figures.
    formatted_count = dotted_thousands(coalesce(F.sum("item_count"), lit(0)))
    items_text = (
        lit(figures["captions"]["electricity_items"])
        if page.fob == "electricity_usd"
        else formatted_count
    )
    return dataset.filter(page.rows).agg(
        lit(name).alias("page_name"),
        count_distinct(*map(expr, page.groups)).alias("group_count"),
        F.sum(page.fob).alias("fob_usd"),
        items_text.alias("items_text"),
        span_text(F.min("month_start"), F.max("month_start")).alias("span_text"),
    )
