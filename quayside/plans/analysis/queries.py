"""Entry points that run each analysis against a data directory. Default arguments serve as examples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.periods import validate_period
from quayside.plans.analysis import (
    prices,
    rankings,
    sketches,
    summaries,
    totals,
    trade,
    trends,
)
from quayside.sources.history import choose_source, write_monthly_files
from quayside.sources.reports import file_period, is_record, parse_records
from quayside.sources.scratch import create_scratch_folder
from quayside.sources.tables import (
    history_path,
    load_history,
    load_last_months,
    load_table,
)

BUSIEST_TARIFFS_SQL = """
    SELECT pos_ncm, count(*) AS row_count
    FROM impo
    GROUP BY pos_ncm
    ORDER BY row_count DESC, pos_ncm NULLS LAST
    LIMIT 20
"""


def history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, period range and distinct counts of the full history."""
    return summaries.summarise_history(load_history(spark, data_dir))


def latest_month_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert the latest reported month to a monthly file and summarise it, falling back to the history if absent."""
    monthly_dir = out_dir or create_scratch_folder(spark, "monthly-files")
    lines_df = load_table(spark, data_dir, "report_lines")
    latest_period = lines_df.filter(is_record()).agg(F.max(file_period())).scalar()
    write_monthly_files(
        parse_records(lines_df.filter(file_period() == latest_period)), monthly_dir
    )
    return summaries.summarise_source(
        choose_source(spark, monthly_dir, history_path(data_dir))
    )


def free_form_sql(
    spark: SparkSession, data_dir: str, sql: str = BUSIEST_TARIFFS_SQL
) -> DataFrame:
    """Run ad hoc SQL on the history, exposed as ``impo``. Defaults to the top tariff codes by row count."""
    return summaries.run_sql(load_history(spark, data_dir), sql)


def period_range_totals(
    spark: SparkSession, data_dir: str, first: str = "202301", last: str = "202312"
) -> DataFrame:
    """Return row counts and declared totals for the full history, a range of months and the latest month."""
    return totals.compute_range_totals(load_history(spark, data_dir), first, last)


def trailing_months_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly declared totals for the latest month and the 12 months before it."""
    return totals.totals_by_month(load_last_months(spark, data_dir, 13))


def yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly FOB deduplicated by item, alongside the raw row-level total, which overcounts."""
    return totals.totals_by_year(load_history(spark, data_dir))


def monthly_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly FOB with its change against both a 12-row lag and the same month of the previous year."""
    return totals.compute_year_over_year(load_history(spark, data_dir))


def tariff_declared_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return declared totals for every tariff code, with the top 20 ranked."""
    return totals.totals_by_tariff(load_history(spark, data_dir))


def top_importers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 importers by FOB across the full history."""
    return rankings.rank_importers(load_history(spark, data_dir))


def importers_in_tariff(
    spark: SparkSession, data_dir: str, prefix: str = "8504"
) -> DataFrame:
    """Return the top 20 importers by FOB within a tariff heading."""
    return rankings.rank_importers_in_tariff(load_history(spark, data_dir), prefix)


def tariff_ranking_year(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Return the top 20 tariff codes by FOB for the given year."""
    return rankings.rank_tariffs(load_history(spark, data_dir), year)


def origin_rows_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 countries of origin by row count in the latest month."""
    return rankings.rank_origins(
        load_last_months(spark, data_dir), load_table(spark, data_dir, "code_labels")
    )


def tariff_market_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three importers and the market concentration for each product and year."""
    return rankings.rank_market_leaders(load_history(spark, data_dir))


def importer_search(
    spark: SparkSession, data_dir: str, search: str = "voltremix"
) -> DataFrame:
    """Return the 20 earliest rows whose importer name contains ``search``."""
    return rankings.search_importer(load_history(spark, data_dir), search)


def tax_burden_by_chapter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute taxes as a share of FOB by year, tariff chapter and tax type."""
    return trade.compute_tax_burden(
        load_history(spark, data_dir), load_table(spark, data_dir, "code_labels")
    )


def origin_shipment_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly share of each origin's goods that is shipped via another country."""
    return trade.compute_shipment_flows(
        load_history(spark, data_dir), load_table(spark, data_dir, "code_labels")
    )


def item_value_outliers(
    spark: SparkSession, data_dir: str, prefix: str = "8504"
) -> DataFrame:
    """Return the 20 largest items whose FOB is an outlier within their tariff heading."""
    return prices.find_value_outliers(load_history(spark, data_dir), prefix)


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unit price outliers within each tariff code and unit."""
    return prices.find_price_outliers(load_history(spark, data_dir))


def iterated_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a price band for each tariff code and unit after iterative outlier removal."""
    return prices.compute_price_bands(load_history(spark, data_dir))


def approx_distinct_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct counts of importers, declarations and tariff codes per month and per trailing year."""
    out_dir = out_dir or create_scratch_folder(spark, "sketches")
    return sketches.estimate_distinct_counts(
        sketches.write_month_sketches(load_history(spark, data_dir), out_dir)
    )


def approx_tariff_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and outlier fences of item FOB for each tariff heading."""
    return sketches.estimate_heading_quartiles(load_history(spark, data_dir))


def approx_heavy_importers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find importers that account for at least 1% of a year's rows."""
    return sketches.find_frequent_importers(load_history(spark, data_dir))


def import_price_index(
    spark: SparkSession, data_dir: str, first_period: str = "201901"
) -> DataFrame:
    """Decompose each sector's yearly change in imports into price and volume, with a chained price index."""
    sectors_df = load_table(spark, data_dir, "sectors")
    return trends.compute_price_index(
        load_history(spark, data_dir), sectors_df, validate_period(first_period)
    )


def origin_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find importers that switched a product's main country of origin, flagging origins used for the first time."""
    return trends.find_origin_switches(load_history(spark, data_dir))


def importer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly retention, churn, reactivation and FOB for each annual cohort of new importers."""
    return trends.compute_cohort_retention(load_history(spark, data_dir))
