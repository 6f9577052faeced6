"""DuckDB SQL that computes the expected results of the explorer views for their example filters."""

from quayside.expected_sql import MONTH, YEAR, items, round_half_up, restore_enye

_REPAIRED_HISTORY = f"(SELECT * REPLACE ({restore_enye('nombre_importador')} AS nombre_importador) FROM impo)"
_VOLUME_AGGS = "count(DISTINCT destinacion) AS declaration_count, count(*) AS item_count, sum(fob) AS fob_usd"
_METRIC_AGGS = f"count(DISTINCT nombre_importador) AS importer_count, {_VOLUME_AGGS}"


def _items_sql(where: str = "true") -> str:
    return items("periodo, destinacion, num_item", _REPAIRED_HISTORY, where)


_ELECTRICAL_GOODS = """
    contains(lower(nombre_importador), 'compañia') AND starts_with(pos_ncm, '85') AND pais_origen = '372'
    AND adu IN ('002', '041', '075') AND substr(destinacion, 6, 4) IN ('IC01', 'IC06')
    AND periodo BETWEEN '201901' AND '202512'
"""
EXPLORER_FILTERED_EXPORT = f"""
    SELECT periodo, destinacion, num_item, nombre_importador AS importer, adu, pos_ncm, fob AS fob_usd
    FROM {_items_sql(_ELECTRICAL_GOODS)} ORDER BY periodo, destinacion, num_item LIMIT 200000
"""

EXPLORER_CARDS = f"""
    WITH gloves AS {_items_sql("starts_with(pos_ncm, '4015.12')")}
    SELECT *, 100 * (fob_usd / nullif(previous_usd, 0) - 1) AS change_pct
    FROM (
        SELECT {_METRIC_AGGS}, (SELECT sum(fob) FROM gloves WHERE periodo BETWEEN '202401' AND '202412') AS previous_usd
        FROM gloves WHERE periodo BETWEEN '202501' AND '202512'
    )
"""

EXPLORER_EVOLUTION = f"""
    SELECT *,
           100 * (fob_usd / nullif(lag(fob_usd) OVER (PARTITION BY grain ORDER BY bucket_start), 0) - 1) AS change_pct
    FROM (
        SELECT grain, CAST(date_trunc(grain, {MONTH}) AS DATE) AS bucket_start, {_METRIC_AGGS}
        FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM {_items_sql()}) GROUP BY 1, 2
    )
"""

EXPLORER_MONTH_BY_YEAR = f"""
    SELECT *, lag(year_no) OVER same_month AS base_year,
           100 * (fob_usd / nullif(lag(fob_usd) OVER same_month, 0) - 1) AS change_pct
    FROM (
        SELECT CAST(right(periodo, 2) AS INTEGER) AS month_no, {YEAR} AS year_no, {_METRIC_AGGS}
        FROM {_items_sql("starts_with(pos_ncm, '4015')")} GROUP BY 1, 2
    )
    WINDOW same_month AS (PARTITION BY month_no ORDER BY year_no)
"""

EXPLORER_RANKINGS = f"""
    WITH chosen AS {_items_sql("periodo BETWEEN '202501' AND '202512'")},
    sums AS (
        SELECT ranking, member_name, {round_half_up("sum(fob)", 2)} AS fob_usd, count(*) AS item_count
        FROM (
            SELECT 'importer' AS ranking, nombre_importador AS member_name, fob FROM chosen
            UNION ALL SELECT 'tariff', pos_ncm, fob FROM chosen
        )
        GROUP BY ALL
    )
    SELECT ranking,
           CAST(row_number() OVER (PARTITION BY ranking ORDER BY fob_usd DESC, member_name) AS INTEGER) AS rank_no,
           member_name, fob_usd, item_count
    FROM sums QUALIFY rank_no <= 15
"""

EXPLORER_SUMMARIES = f"""
    WITH chosen AS {_items_sql()}
    SELECT 'month' AS summary_kind, periodo, NULL AS year_no, NULL AS importer, {_VOLUME_AGGS} FROM chosen GROUP BY 2
    UNION ALL SELECT 'importer', NULL, NULL, nombre_importador, {_VOLUME_AGGS} FROM chosen GROUP BY 4
    UNION ALL SELECT 'year_importer', NULL, {YEAR}, nombre_importador, {_VOLUME_AGGS} FROM chosen GROUP BY 3, 4
"""

_CHAPTER_85_BY_DATE = f"""
    {MONTH} BETWEEN DATE '2022-03-15' AND DATE '2025-11-01' AND starts_with(pos_ncm, '85')
    AND substr(destinacion, 6, 4) IN ('IC01', 'IC06')
"""
EXPLORER_SESSION = f"""
    SELECT view_name, CAST(date_trunc(grain, {MONTH}) AS DATE) AS bucket_start,
           CASE WHEN contains(view_name, 'importer') THEN nombre_importador END AS importer, {_METRIC_AGGS}
    FROM {_items_sql(_CHAPTER_85_BY_DATE)}, (
        VALUES ('total', NULL), ('month', 'month'), ('quarter', 'quarter'), ('year', 'year'), ('importer', NULL),
               ('year_importer', 'year')
    ) AS views(view_name, grain)
    GROUP BY ALL
"""
