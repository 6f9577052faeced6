"""DuckDB reference queries that define the expected results of the data quality checks."""

from quayside.expected_sql import (
    MONTH,
    MONTH_ITEMS,
    ORIGIN_NAMES,
    ORIGINS,
    round_half_up,
)
from quayside.functions.names import COMPANY_PATTERN


def _unmapped_codes_sql(column: str, kind: str) -> str:
    known_codes = f"(SELECT code FROM code_labels WHERE code_kind = '{kind}')"
    return f"""
        SELECT '{column}' AS column_name, {column} AS code, count(*) AS row_count, min(periodo) AS first_period,
               max(periodo) AS last_period, trim({column}, ' ') IN {known_codes} AS fixed_by_trim
        FROM impo WHERE {column} IS NOT NULL AND {column} NOT IN {known_codes} GROUP BY {column}
    """


HISTORY_COVERAGE = f"""
    WITH calendar AS (
        SELECT CAST(unnest(generate_series(min({MONTH}), max({MONTH}), INTERVAL 1 MONTH)) AS DATE) AS month_start
        FROM impo
    ),
    dated AS (
        SELECT {MONTH} AS month, TRY_CAST(trim(fecha)[:4] || '-' || trim(fecha)[5:] || '-01' AS DATE) AS day FROM impo
    )
    SELECT strftime(month_start, '%Y%m') AS periodo, month_start, count(month) AS row_count, row_count = 0 AS is_gap,
           count(*) FILTER (day < month) AS late_rows, count(month) - count(day) AS bad_date_rows
    FROM calendar LEFT JOIN dated ON month = month_start GROUP BY month_start
"""

_CONFLICTS = ", ".join(
    f"CASE WHEN count(DISTINCT {field}) > 1 THEN '{field}' END"
    for field in (
        "adu",
        "nombre_importador",
        "cant_unidad_medida",
        "fob_unitario_usd",
        "pais_origen",
        "pos_ncm",
    )
)
ITEM_CONSISTENCY_AUDIT = f"""
    SELECT periodo, destinacion, num_item, concat_ws(',', {_CONFLICTS}) AS conflicting_fields, count(*) AS row_count,
           min(fob_unitario_usd) AS min_fob_usd, max(fob_unitario_usd) AS max_fob_usd
    FROM impo GROUP BY periodo, destinacion, num_item HAVING conflicting_fields <> ''
"""

DECLARATION_RECONCILIATION = f"""
    WITH declarations AS (
        SELECT periodo, destinacion, max(fob_total_usd) AS declared_usd, {round_half_up("sum(fob)", 2)} AS items_usd,
               {round_half_up("declared_usd - items_usd", 2)} AS difference_usd, count(*) AS item_count,
               count(*) - count(fob) AS unvalued_count
        FROM {MONTH_ITEMS} GROUP BY periodo, destinacion
    )
    SELECT periodo, destinacion,
           CASE WHEN declared_usd IS NULL THEN 'no_total' WHEN unvalued_count > 0 THEN 'unvalued_items'
                WHEN abs(difference_usd) > 1 THEN 'mismatch' END AS finding,
           * EXCLUDE (periodo, destinacion)
    FROM declarations WHERE finding IS NOT NULL
"""

REPEATED_ITEMS = f"""
    SELECT periodo, nombre_importador AS importer, pos_ncm, cant_unidad_medida AS quantity, fob AS fob_usd,
           count(*) AS item_count, count(DISTINCT destinacion) AS declaration_count, sum(fob) - fob AS excess_usd,
           starts_with(pos_ncm, '2716') AS is_electricity
    FROM {MONTH_ITEMS}
    WHERE fob > 0 AND nombre_importador IS NOT NULL AND pos_ncm IS NOT NULL AND cant_unidad_medida IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5 HAVING count(*) > 1
"""

RE_REPORTED_DECLARATIONS = f"""
    WITH versions AS (
        SELECT destinacion, periodo, count(*) AS size, {round_half_up("sum(fob)", 2)} AS total FROM {MONTH_ITEMS} GROUP BY ALL
    )
    SELECT destinacion, count(*) AS month_count, min(periodo) AS first_period, max(periodo) AS last_period,
           first(total ORDER BY periodo) AS first_fob_usd, last(total ORDER BY periodo) AS last_fob_usd,
           arg_min(size, periodo) <> arg_max(size, periodo) OR first_fob_usd IS DISTINCT FROM last_fob_usd AS is_amended
    FROM versions GROUP BY destinacion HAVING month_count > 1
"""

UNMAPPED_CODES = " UNION ALL ".join(
    [
        _unmapped_codes_sql("adu", "office"),
        _unmapped_codes_sql("medio_transporte", "transport"),
        _unmapped_codes_sql("unidad_medida", "unit"),
        _unmapped_codes_sql("pais_origen", "country"),
        _unmapped_codes_sql("pais_procedencia", "country"),
        _unmapped_codes_sql("arancel_concepto", "tax"),
    ]
)

ORIGIN_ENRICHMENT = f"""
    SELECT used AS origin_code, {ORIGIN_NAMES}, coalesce(resolved_by, 'none') AS resolved_by, row_count
    FROM (SELECT trim(pais_origen, ' ') AS used, count(*) AS row_count FROM impo GROUP BY 1)
    LEFT JOIN {ORIGINS} ON used = origin_code
"""

IMPORTER_NAME_PROFILE = rf"""
    SELECT importer,
           regexp_replace(
               regexp_replace(importer, '([A-Za-z])\?([A-Za-z])', '\1Ñ\2', 'g'), '([A-Za-z])\?([A-Za-z])', '\1Ñ\2', 'g'
           ) AS repaired_name,
           regexp_matches(upper(importer), '{COMPANY_PATTERN}') AS is_company, count(*) AS row_count
    FROM (SELECT trim(nombre_importador, ' ') AS importer FROM impo) WHERE importer IS NOT NULL GROUP BY importer
"""
