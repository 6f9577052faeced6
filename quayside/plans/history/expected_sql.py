"""DuckDB reference queries that define the expected contents of the tables derived from the history."""

from quayside.expected_sql import RECORDS, YEAR, items

SPLIT_HISTORY_BY_YEAR = f"""
    SELECT {YEAR} AS year_no, count(*) AS row_count, count(DISTINCT periodo) AS month_count,
           min(periodo) AS first_period, max(periodo) AS last_period,
           count(DISTINCT nombre_importador) AS importer_count, sum(arancel_monto) AS tax_usd
    FROM impo GROUP BY 1
"""

COMPACT_HISTORY = (
    "SELECT DISTINCT * EXCLUDE (arancel_concepto, arancel_monto) FROM impo"
)

ITEM_TABLE_UPSERT = f"""
    WITH both_sources AS (
        SELECT *, 'history' AS source_name FROM impo
        UNION ALL BY NAME SELECT *, 'report' AS source_name FROM {RECORDS}
    ),
    winning AS (
        SELECT * FROM both_sources
        QUALIFY rank() OVER (PARTITION BY destinacion, num_item ORDER BY periodo DESC, source_name DESC) = 1
    )
    SELECT destinacion, num_item, periodo, max(nombre_importador) AS nombre_importador, max(pos_ncm) AS pos_ncm,
           max(pais_origen) AS pais_origen, max(fob_unitario_usd) AS fob_usd, sum(arancel_monto) AS tax_usd, source_name
    FROM winning GROUP BY destinacion, num_item, periodo, source_name
"""

REPUBLISHED_MONTH_DIFF = f"""
    WITH records AS {RECORDS},
    stored AS {items("periodo, destinacion, num_item", "impo", "periodo IN (SELECT periodo FROM records)")},
    reported AS {items("periodo, destinacion, num_item", "records", "periodo IN (SELECT periodo FROM impo)")}
    SELECT coalesce(s.periodo, r.periodo) AS periodo, coalesce(s.destinacion, r.destinacion) AS destinacion,
           coalesce(s.num_item, r.num_item) AS num_item,
           CASE WHEN s.periodo IS NULL THEN 'added' WHEN r.periodo IS NULL THEN 'withdrawn' ELSE 'changed' END
               AS change_kind,
           s.fob AS old_fob_usd, r.fob AS new_fob_usd, s.pos_ncm AS old_pos_ncm, r.pos_ncm AS new_pos_ncm
    FROM stored s FULL JOIN reported r
      ON s.periodo = r.periodo AND s.destinacion IS NOT DISTINCT FROM r.destinacion
         AND s.num_item IS NOT DISTINCT FROM r.num_item
    WHERE s.periodo IS NULL OR r.periodo IS NULL OR s.fob IS DISTINCT FROM r.fob OR s.pos_ncm IS DISTINCT FROM r.pos_ncm
"""
