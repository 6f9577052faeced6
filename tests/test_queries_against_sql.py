"""Compare every query that has a SQL equivalent with the result of running that SQL in DuckDB."""

import pytest

from quayside.catalog import QUERIES
from quayside.errors import MissingInput
from quayside.plans.analysis import expected_sql as analysis_sql
from quayside.plans.analysis import queries as analysis
from quayside.plans.dashboard import expected_sql as dashboard_sql
from quayside.plans.dashboard import queries as dashboard
from quayside.plans.explorer import expected_sql as explorer_sql
from quayside.plans.explorer import queries as explorer
from quayside.plans.exports import expected_sql as exports_sql
from quayside.plans.exports import queries as exports
from quayside.plans.history import expected_sql as history_sql
from quayside.plans.history import queries as history
from quayside.plans.ingest import expected_sql as ingest_sql
from quayside.plans.ingest import queries as ingest
from quayside.plans.models import expected_sql as models_sql
from quayside.plans.models import queries as models
from quayside.plans.quality import expected_sql as quality_sql
from quayside.plans.quality import queries as quality
from quayside.streaming import expected_sql as streaming_sql
from quayside.streaming import queries as streaming
from tests.compare import assert_matches_sql, assert_same_rows

EXPECTED_SQL = {
    ingest.listing_links: ingest_sql.LISTING_LINKS,
    ingest.download_plan: ingest_sql.DOWNLOAD_PLAN,
    ingest.report_line_audit: ingest_sql.REPORT_LINE_AUDIT,
    ingest.arrival_order_check: ingest_sql.ARRIVAL_ORDER_CHECK,
    history.split_history_by_year: history_sql.SPLIT_HISTORY_BY_YEAR,
    history.compact_history: history_sql.COMPACT_HISTORY,
    history.item_table_upsert: history_sql.ITEM_TABLE_UPSERT,
    history.republished_month_diff: history_sql.REPUBLISHED_MONTH_DIFF,
    analysis.history_summary: analysis_sql.HISTORY_SUMMARY,
    analysis.latest_month_summary: analysis_sql.LATEST_MONTH_SUMMARY,
    analysis.free_form_sql: analysis_sql.BUSIEST_TARIFF_CODES,
    analysis.period_range_totals: analysis_sql.PERIOD_RANGE_TOTALS,
    analysis.trailing_months_totals: analysis_sql.TRAILING_MONTHS_TOTALS,
    analysis.yearly_totals: analysis_sql.YEARLY_TOTALS,
    analysis.monthly_year_over_year: analysis_sql.MONTHLY_YEAR_OVER_YEAR,
    analysis.tariff_declared_totals: analysis_sql.TARIFF_DECLARED_TOTALS,
    analysis.top_importers: analysis_sql.TOP_IMPORTERS,
    analysis.importers_in_tariff: analysis_sql.IMPORTERS_IN_TARIFF,
    analysis.tariff_ranking_year: analysis_sql.TARIFF_RANKING_YEAR,
    analysis.origin_rows_latest: analysis_sql.ORIGIN_ROWS_LATEST,
    analysis.tariff_market_leaders: analysis_sql.TARIFF_MARKET_LEADERS,
    analysis.importer_search: analysis_sql.IMPORTER_SEARCH,
    analysis.tax_burden_by_chapter: analysis_sql.TAX_BURDEN_BY_CHAPTER,
    analysis.origin_shipment_flows: analysis_sql.ORIGIN_SHIPMENT_FLOWS,
    analysis.item_value_outliers: analysis_sql.ITEM_VALUE_OUTLIERS,
    analysis.unit_price_outliers: analysis_sql.UNIT_PRICE_OUTLIERS,
    analysis.import_price_index: analysis_sql.IMPORT_PRICE_INDEX,
    analysis.origin_switches: analysis_sql.ORIGIN_SWITCHES,
    analysis.importer_cohorts: analysis_sql.IMPORTER_COHORTS,
    exports.importer_export: exports_sql.IMPORTER_EXPORT,
    exports.importer_matches: exports_sql.IMPORTER_MATCHES,
    exports.tariff_prefix_export: exports_sql.TARIFF_PREFIX_EXPORT,
    exports.public_demo_extract: exports_sql.PUBLIC_DEMO_EXTRACT,
    exports.demo_excluded_importers: exports_sql.DEMO_EXCLUDED_IMPORTERS,
    exports.monthly_item_table: exports_sql.MONTHLY_ITEM_TABLE,
    exports.watchlist_item_detail: exports_sql.WATCHLIST_ITEM_DETAIL,
    exports.watchlist_summary: exports_sql.WATCHLIST_SUMMARY,
    exports.watchlist_totals: exports_sql.WATCHLIST_TOTALS,
    exports.watchlist_prefix_match: exports_sql.WATCHLIST_PREFIX_MATCH,
    explorer.explorer_filtered_export: explorer_sql.EXPLORER_FILTERED_EXPORT,
    explorer.explorer_cards: explorer_sql.EXPLORER_CARDS,
    explorer.explorer_evolution: explorer_sql.EXPLORER_EVOLUTION,
    explorer.explorer_month_by_year: explorer_sql.EXPLORER_MONTH_BY_YEAR,
    explorer.explorer_rankings: explorer_sql.EXPLORER_RANKINGS,
    explorer.explorer_summaries: explorer_sql.EXPLORER_SUMMARIES,
    explorer.explorer_session: explorer_sql.EXPLORER_SESSION,
    dashboard.dashboard_extract: dashboard_sql.DASHBOARD_EXTRACT,
    dashboard.dashboard_publish: dashboard_sql.DASHBOARD_PUBLISH,
    dashboard.dashboard_restatement: dashboard_sql.DASHBOARD_RESTATEMENT,
    dashboard.dashboard_cross_filter: dashboard_sql.DASHBOARD_CROSS_FILTER,
    dashboard.dashboard_run_figures: dashboard_sql.DASHBOARD_RUN_FIGURES,
    dashboard.dashboard_kpis: dashboard_sql.DASHBOARD_KPIS,
    dashboard.dashboard_monthly_evolution: dashboard_sql.DASHBOARD_MONTHLY_EVOLUTION,
    dashboard.dashboard_origin_evolution: dashboard_sql.DASHBOARD_ORIGIN_EVOLUTION,
    dashboard.dashboard_top_origins: dashboard_sql.DASHBOARD_TOP_ORIGINS,
    dashboard.dashboard_top_sectors: dashboard_sql.DASHBOARD_TOP_SECTORS,
    dashboard.dashboard_transport_ranking: dashboard_sql.DASHBOARD_TRANSPORT_RANKING,
    dashboard.dashboard_origin_drilldown: dashboard_sql.DASHBOARD_ORIGIN_DRILLDOWN,
    dashboard.dashboard_origin_map: dashboard_sql.DASHBOARD_ORIGIN_MAP,
    dashboard.dashboard_winners_losers: dashboard_sql.DASHBOARD_WINNERS_LOSERS,
    dashboard.dashboard_partner_share_by_year: dashboard_sql.DASHBOARD_PARTNER_SHARE_BY_YEAR,
    dashboard.dashboard_selection_evolution: dashboard_sql.DASHBOARD_SELECTION_EVOLUTION,
    dashboard.dashboard_product_tree: dashboard_sql.DASHBOARD_PRODUCT_TREE,
    dashboard.dashboard_sector_by_partner: dashboard_sql.DASHBOARD_SECTOR_BY_PARTNER,
    dashboard.dashboard_chapter_changes: dashboard_sql.DASHBOARD_CHAPTER_CHANGES,
    dashboard.dashboard_transport_by_year: dashboard_sql.DASHBOARD_TRANSPORT_BY_YEAR,
    dashboard.dashboard_region_by_transport: dashboard_sql.DASHBOARD_REGION_BY_TRANSPORT,
    dashboard.dashboard_calendar: dashboard_sql.DASHBOARD_CALENDAR,
    dashboard.dashboard_value_per_item: dashboard_sql.DASHBOARD_VALUE_PER_ITEM,
    dashboard.dashboard_electricity_vs_fuels: dashboard_sql.DASHBOARD_ELECTRICITY_VS_FUELS,
    quality.history_coverage: quality_sql.HISTORY_COVERAGE,
    quality.item_consistency_audit: quality_sql.ITEM_CONSISTENCY_AUDIT,
    quality.declaration_reconciliation: quality_sql.DECLARATION_RECONCILIATION,
    quality.repeated_items: quality_sql.REPEATED_ITEMS,
    quality.re_reported_declarations: quality_sql.RE_REPORTED_DECLARATIONS,
    quality.unmapped_codes: quality_sql.UNMAPPED_CODES,
    quality.origin_enrichment: quality_sql.ORIGIN_ENRICHMENT,
    quality.importer_name_profile: quality_sql.IMPORTER_NAME_PROFILE,
    models.importer_name_clusters: models_sql.IMPORTER_NAME_CLUSTERS,
    models.merged_top_importers: models_sql.MERGED_TOP_IMPORTERS,
    models.similar_importers: models_sql.SIMILAR_IMPORTERS,
    streaming.stream_monthly_item_totals: streaming_sql.MONTHLY_ITEM_TOTALS,
    streaming.stream_delivery_windows: streaming_sql.DELIVERY_WINDOWS,
    streaming.stream_watchlist_alerts: streaming_sql.WATCHLIST_ALERTS,
    streaming.stream_price_alerts: streaming_sql.PRICE_ALERTS,
    streaming.stream_new_importer_products: streaming_sql.NEW_IMPORTER_PRODUCTS,
}

# Approximate queries, trained models and iterated price bands are tested separately.
QUERIES_WITHOUT_SQL = {
    "approx_distinct_counts",
    "approx_heavy_importers",
    "approx_tariff_quartiles",
    "company_name_model",
    "importer_segments",
    "item_value_model",
    "iterated_price_bands",
    "sector_forecast",
    "transport_imputation",
}
QUERIES_REQUIRING_WATCHLIST = {exports.watchlist_item_detail, exports.watchlist_summary}


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("query", EXPECTED_SQL)
def test_query_matches_expected_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    if tables == "empty_dir" and query in QUERIES_REQUIRING_WATCHLIST:
        with pytest.raises(MissingInput, match="no valid code"):
            query(spark, data_dir)
    else:
        assert_matches_sql(query(spark, data_dir), data_dir, EXPECTED_SQL[query])


def test_every_query_has_expected_sql_or_is_exempt():
    assert {
        query.__name__ for query in EXPECTED_SQL
    } == QUERIES.keys() - QUERIES_WITHOUT_SQL


@pytest.mark.parametrize("other", [[], [("b", None)], [("b", 2.01)], [("a", 1.0)]])
def test_assert_same_rows_detects_mismatch(other):
    with pytest.raises(AssertionError):
        assert_same_rows([("b", 2.0), ("a", 1.0)], [("a", 1.0), *other])
