"""DuckDB reference queries that define the expected result of each export for its example arguments."""

from quayside.expected_sql import (
    MONTH_ITEMS,
    NCM6,
    WATCHED_CODES,
    YEAR,
    items,
    lookup_label,
    round_half_up,
)
from quayside.functions.names import COMPANY_PATTERN

_IS_COMPANY = (
    f"regexp_matches(upper(trim(nombre_importador, ' ')), '{COMPANY_PATTERN}')"
)
_TRIMMED_NAMES = (
    "(SELECT * REPLACE (trim(nombre_importador, ' ') AS nombre_importador) FROM impo)"
)
_WATCHLIST_ROWS = (
    f"(SELECT *, {NCM6} AS ncm6 FROM impo WHERE {NCM6} IN {WATCHED_CODES})"
)

IMPORTER_EXPORT = "SELECT * FROM impo WHERE upper(nombre_importador) LIKE '%COMPA_IA%' AND pos_ncm LIKE '8504%'"

IMPORTER_MATCHES = """
    SELECT nombre_importador AS importer, count(*) AS row_count
    FROM impo WHERE upper(nombre_importador) LIKE '%COMPA_IA%' GROUP BY 1
"""

TARIFF_PREFIX_EXPORT = "SELECT * FROM impo WHERE starts_with(pos_ncm, '8504')"

PUBLIC_DEMO_EXTRACT = f"""
    SELECT * FROM impo
    WHERE starts_with(pos_ncm, '4015') AND {YEAR} >= (SELECT max({YEAR}) - 2 FROM impo) AND {_IS_COMPANY}
"""

DEMO_EXCLUDED_IMPORTERS = f"""
    SELECT DISTINCT trim(nombre_importador, ' ') AS importer
    FROM impo WHERE starts_with(pos_ncm, '4015') AND NOT {_IS_COMPANY} ORDER BY 1 LIMIT 15
"""

MONTHLY_ITEM_TABLE = f"""
    SELECT nombre_importador AS importer, destinacion AS declaration, substr(destinacion, 6, 4) AS regime_type,
           TRY_CAST(trim(fecha)[:4] || '-' || trim(fecha)[5:] || '-01' AS DATE) AS month_start,
           {lookup_label("transport", "trim(medio_transporte, ' ')", "medio_transporte")} AS transport,
           {lookup_label("unit", "unidad_medida")} AS unit, cant_unidad_medida AS quantity, fob AS fob_usd,
           {lookup_label("country", "pais_origen")} AS origin, {lookup_label("office", "adu")} AS office
    FROM {items("adu, destinacion, num_item", _TRIMMED_NAMES, "periodo = (SELECT max(periodo) FROM impo)")}
"""

WATCHLIST_ITEM_DETAIL = f"""
    SELECT ncm6, pos_ncm, adu, office, destinacion, num_item, fecha, nombre_importador, unit,
           max(cant_unidad_medida) AS quantity, max(fob_unitario_usd) AS fob_item_usd,
           max(fob_total_usd) AS fob_declaration_usd, max(divisa) AS divisa, pais_origen, origin, pais_procedencia,
           provenance, sum(arancel_monto) AS tax_usd
    FROM (
        SELECT *, {lookup_label("office", "adu")} AS office, {lookup_label("unit", "unidad_medida")} AS unit,
               {lookup_label("country", "pais_origen")} AS origin, {lookup_label("country", "pais_procedencia")} AS provenance
        FROM {_WATCHLIST_ROWS}
    )
    GROUP BY ALL
"""

WATCHLIST_SUMMARY = f"""
    SELECT code AS ncm6, count(i.ncm6) AS item_count, count(DISTINCT nombre_importador) AS importer_count,
           {round_half_up("sum(fob)", 2)} AS fob_usd, item_count > 0 AS has_movement
    FROM {WATCHED_CODES} LEFT JOIN {items("ncm6, destinacion, num_item", _WATCHLIST_ROWS)} i ON code = i.ncm6 GROUP BY code
"""

WATCHLIST_TOTALS = f"""
    SELECT count(*) AS code_count, count(*) FILTER (has_movement) AS moved_count,
           count(*) FILTER (NOT has_movement) AS idle_count, CAST(coalesce(sum(item_count), 0) AS BIGINT) AS item_count,
           {round_half_up("sum(fob_usd)", 2)} AS fob_usd
    FROM ({WATCHLIST_SUMMARY})
"""

WATCHLIST_PREFIX_MATCH = f"""
    SELECT periodo, destinacion, num_item, pos_ncm, fob AS fob_usd, arg_max(code, length(code)) AS longest_code,
           count(*) AS code_count
    FROM {MONTH_ITEMS} JOIN {WATCHED_CODES} ON starts_with(replace(pos_ncm, '.', ''), code) GROUP BY ALL
"""
