"""DuckDB reference queries for the expected output of the streaming jobs after all input is processed."""

from quayside.expected_sql import MONTH, MONTH_ITEMS, NCM6, RECORDS, WATCHED_CODES


def _unit_prices_sql(source: str) -> str:
    return f"""(
        SELECT DISTINCT destinacion, num_item, pos_ncm, unidad_medida,
                        fob_unitario_usd / cant_unidad_medida AS unit_price
        FROM {source} WHERE fob_unitario_usd > 0 AND cant_unidad_medida > 0
    )"""


def _importer_products_sql(source: str) -> str:
    return f"(SELECT *, upper(trim(nombre_importador, ' ')) AS importer, {NCM6} AS ncm6 FROM {source})"


MONTHLY_ITEM_TOTALS = f"""
    SELECT *
    FROM (SELECT periodo, count(*) AS row_count FROM impo GROUP BY 1)
    JOIN (SELECT periodo, count(*) AS item_count, sum(fob) AS fob_usd FROM {MONTH_ITEMS} GROUP BY 1) USING (periodo)
"""

DELIVERY_WINDOWS = f"""
    SELECT timezone('UTC', day) AS window_start, periodo, count(*) AS record_count,
           count(*) FILTER (trim(fecha) < periodo) AS backdated_count,
           CAST(datediff('month', {MONTH}, day) AS INTEGER) AS months_behind
    FROM (SELECT *, date_trunc('day', timezone('UTC', received_at)) AS day FROM {RECORDS}) GROUP BY day, periodo
"""

WATCHLIST_ALERTS = f"""
    SELECT destinacion, num_item, {NCM6} AS ncm6, periodo, nombre_importador AS importer, fob_unitario_usd AS fob_usd,
           received_at
    FROM {RECORDS} WHERE {NCM6} IN {WATCHED_CODES}
    QUALIFY row_number() OVER (PARTITION BY destinacion, num_item ORDER BY received_at, file_path, line_no) = 1
"""

PRICE_ALERTS = f"""
    WITH quartiles AS (
        SELECT pos_ncm, unidad_medida, quantile_cont(unit_price, 0.25) AS q1, quantile_cont(unit_price, 0.75) AS q3
        FROM {_unit_prices_sql("impo")} GROUP BY ALL HAVING count(*) >= 8
    )
    SELECT reported.*, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
    FROM {_unit_prices_sql(RECORDS)} reported JOIN quartiles USING (pos_ncm, unidad_medida)
    WHERE greatest(low_fence - unit_price, unit_price - high_fence) > 1e-6 * unit_price
"""

NEW_IMPORTER_PRODUCTS = f"""
    WITH known AS {_importer_products_sql("impo")}
    SELECT importer, ncm6, min(periodo) AS first_period, min(received_at) AS first_received_at,
           count(DISTINCT destinacion) AS declaration_count,
           NOT EXISTS (FROM known WHERE known.importer = reported.importer) AS new_importer
    FROM {_importer_products_sql(RECORDS)} reported ANTI JOIN known USING (importer, ncm6)
    WHERE importer <> '' AND ncm6 <> '' GROUP BY importer, ncm6
"""
