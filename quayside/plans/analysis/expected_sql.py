"""DuckDB reference queries defining the expected result of each analysis for its example arguments."""

from quayside.expected_sql import (
    ITEMS,
    LAST_MONTH,
    MONTH,
    MONTH_ITEMS,
    NCM6,
    RECORDS,
    YEAR,
    round_to_dollars,
    items,
    lookup_label,
    round_half_up,
    restore_enye,
)


def _top_twenty_sql(group_col: str, alias: str, source: str) -> str:
    return f"""
        SELECT CAST(row_number() OVER (ORDER BY fob_usd DESC, {alias}) AS INTEGER) AS rank_no, *
        FROM (
            SELECT {group_col} AS {alias}, {round_to_dollars("sum(fob)")} AS fob_usd, count(*) AS item_count FROM {source} GROUP BY 1
        )
        QUALIFY rank_no <= 20
    """


def _scope_totals_sql(scope: str, where: str) -> str:
    return f"""
        SELECT '{scope}' AS scope, count(*) AS row_count, sum(fob_total_usd) AS raw_total_usd,
               min({MONTH}) AS first_month, max({MONTH}) AS last_month
        FROM impo WHERE {where}
    """


HISTORY_SUMMARY = """
    SELECT count(*) AS row_count, count(DISTINCT periodo) AS month_count, min(periodo) AS first_period,
           max(periodo) AS last_period, count(DISTINCT nombre_importador) AS importer_count,
           count(DISTINCT pos_ncm) AS tariff_count
    FROM impo
"""

LATEST_MONTH_SUMMARY = f"""
    WITH records AS {RECORDS},
    chosen AS (
        SELECT * FROM records WHERE periodo = (SELECT max(periodo) FROM records)
        UNION ALL BY NAME SELECT * FROM impo WHERE NOT EXISTS (FROM records)
    )
    SELECT (SELECT coalesce(max(periodo), 'history') FROM records) AS source_name, count(*) AS row_count,
           count(DISTINCT destinacion) AS declaration_count,
           count(DISTINCT num_item || ' ' || destinacion) AS item_count,
           count(DISTINCT nombre_importador) AS importer_count, count(DISTINCT pos_ncm) AS tariff_count,
           count(DISTINCT [num_item || ' ' || destinacion]) AS items_with_null,
           count(DISTINCT [nombre_importador]) AS importers_with_null, count(DISTINCT [pos_ncm]) AS tariffs_with_null
    FROM chosen
"""

BUSIEST_TARIFF_CODES = "SELECT pos_ncm, count(*) AS row_count FROM impo GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 20"

PERIOD_RANGE_TOTALS = " UNION ALL ".join(
    [
        _scope_totals_sql("all", "true"),
        _scope_totals_sql(
            "range", f"{MONTH} BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'"
        ),
        _scope_totals_sql("latest", "periodo = (SELECT max(periodo) FROM impo)"),
    ]
)

TRAILING_MONTHS_TOTALS = f"""
    SELECT periodo, sum(fob_total_usd) AS raw_total_usd
    FROM impo WHERE {MONTH} >= {LAST_MONTH} - INTERVAL 12 MONTH GROUP BY periodo
"""

YEARLY_TOTALS = f"""
    SELECT *
    FROM (
        SELECT {YEAR} AS year_no, count(*) AS row_count, {round_to_dollars("sum(fob_total_usd)")} AS raw_total_usd
        FROM impo GROUP BY 1
    )
    JOIN (
        SELECT {YEAR} AS year_no, count(*) AS item_count, {round_to_dollars("sum(fob)")} AS fob_usd FROM {MONTH_ITEMS} GROUP BY 1
    ) USING (year_no)
"""

MONTHLY_YEAR_OVER_YEAR = f"""
    WITH months AS (
        SELECT periodo, sum(fob) AS fob_usd, lag(sum(fob), 12) OVER (ORDER BY periodo) AS lagged_usd
        FROM {MONTH_ITEMS} GROUP BY periodo
    )
    SELECT m.*, {round_half_up("100 * (m.fob_usd / nullif(m.lagged_usd, 0) - 1)", 1)} AS lagged_pct,
           ago.fob_usd AS year_ago_usd, {round_half_up("100 * (m.fob_usd / nullif(ago.fob_usd, 0) - 1)", 1)} AS year_ago_pct
    FROM months m LEFT JOIN months ago ON CAST(ago.periodo AS INTEGER) = CAST(m.periodo AS INTEGER) - 100
"""

TARIFF_DECLARED_TOTALS = f"""
    WITH years AS (SELECT pos_ncm, sum(fob_total_usd) AS total FROM impo GROUP BY pos_ncm, {YEAR}),
    totals AS (
        SELECT pos_ncm, sum(total) AS raw_total_usd, sum({round_to_dollars("total")}) AS yearly_parts_usd,
               row_number() OVER (PARTITION BY pos_ncm IS NULL ORDER BY yearly_parts_usd DESC, pos_ncm) AS place
        FROM years GROUP BY pos_ncm
    )
    SELECT * EXCLUDE (place), CASE WHEN pos_ncm IS NOT NULL AND place <= 20 THEN CAST(place AS INTEGER) END AS top_no
    FROM totals
"""

TOP_IMPORTERS = _top_twenty_sql(
    "nombre_importador", "importer", items("nombre_importador, destinacion, num_item")
)

IMPORTERS_IN_TARIFF = _top_twenty_sql(
    "nombre_importador",
    "importer",
    items("destinacion, num_item", where="starts_with(pos_ncm, '8504')"),
)

TARIFF_RANKING_YEAR = _top_twenty_sql(
    "pos_ncm", "pos_ncm", items("destinacion, num_item", where=f"{YEAR} = 2024")
)

ORIGIN_ROWS_LATEST = f"""
    SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, origin) AS INTEGER) AS rank_no, origin, count(*) AS row_count
    FROM (SELECT {lookup_label("country", "pais_origen")} AS origin FROM impo WHERE periodo = (SELECT max(periodo) FROM impo))
    GROUP BY origin QUALIFY rank_no <= 15
"""

TARIFF_MARKET_LEADERS = f"""
    WITH buyers AS (
        SELECT {NCM6} AS ncm6, {YEAR} AS year_no, nombre_importador AS importer, {round_half_up("sum(fob)", 2)} AS fob_usd
        FROM {MONTH_ITEMS} WHERE fob > 0 AND pos_ncm IS NOT NULL AND nombre_importador IS NOT NULL GROUP BY ALL
    ),
    shares AS (SELECT *, fob_usd / nullif(sum(fob_usd) OVER (PARTITION BY ncm6, year_no), 0) AS fob_share FROM buyers)
    SELECT ncm6, year_no, CAST(row_number() OVER (market ORDER BY fob_usd DESC, importer) AS INTEGER) AS rank_no,
           importer, fob_usd, fob_share, count(*) OVER market AS importer_count,
           sum(fob_share * fob_share) OVER market AS concentration
    FROM shares WINDOW market AS (PARTITION BY ncm6, year_no) QUALIFY rank_no <= 3
"""

IMPORTER_SEARCH = """
    SELECT periodo, destinacion, num_item, nombre_importador, pos_ncm, fob_unitario_usd
    FROM impo WHERE upper(nombre_importador) LIKE '%VOLTREMIX%' ORDER BY ALL LIMIT 20
"""

TAX_BURDEN_BY_CHAPTER = f"""
    WITH valued AS (
        SELECT periodo, destinacion, num_item, {YEAR} AS year_no, left(pos_ncm, 2) AS chapter_code,
               sum(fob) OVER (PARTITION BY {YEAR}, left(pos_ncm, 2)) AS chapter_fob_usd
        FROM {MONTH_ITEMS} WHERE fob IS NOT NULL
    ),
    payments AS (
        SELECT periodo, destinacion, num_item, arancel_concepto, coalesce(max(arancel_monto), 0) AS paid
        FROM impo WHERE arancel_concepto IS NOT NULL GROUP BY ALL
    )
    SELECT year_no, chapter_code, arancel_concepto, {lookup_label("tax", "arancel_concepto")} AS tax_label,
           count(*) AS item_count, sum(paid) AS tax_usd, max(chapter_fob_usd) AS chapter_fob_usd,
           sum(paid) / nullif(max(chapter_fob_usd), 0) AS tax_rate
    FROM valued v JOIN payments p
      ON v.periodo = p.periodo AND v.destinacion = p.destinacion AND v.num_item IS NOT DISTINCT FROM p.num_item
    GROUP BY year_no, chapter_code, arancel_concepto
"""

ORIGIN_SHIPMENT_FLOWS = f"""
    WITH flows AS (
        SELECT {YEAR} AS year_no, trim(pais_origen, ' ') AS origin_code, trim(pais_procedencia, ' ') AS shipment_code,
               count(*) AS item_count, sum(fob) AS fob_usd
        FROM {MONTH_ITEMS} WHERE fob IS NOT NULL AND origin_code <> '' AND shipment_code <> '' GROUP BY ALL
    )
    SELECT year_no, origin_code, shipment_code, {lookup_label("country", "origin_code")} AS origin,
           {lookup_label("country", "shipment_code")} AS shipped_from, origin_code <> shipment_code AS is_indirect, item_count,
           fob_usd, fob_usd / nullif(sum(fob_usd) OVER (PARTITION BY year_no, origin_code), 0) AS fob_share
    FROM flows
"""

ITEM_VALUE_OUTLIERS = f"""
    SELECT destinacion, num_item, pos_ncm, fob AS fob_usd,
           quantile_cont(fob, 0.25) OVER () AS q1_usd, quantile_cont(fob, 0.75) OVER () AS q3_usd
    FROM {items("destinacion, num_item", where="starts_with(pos_ncm, '8504') AND fob_unitario_usd IS NOT NULL")}
    QUALIFY round(greatest(fob - q3_usd, q1_usd - fob) - 1.5 * (q3_usd - q1_usd), 6) > 0
    ORDER BY fob DESC, destinacion, num_item LIMIT 20
"""

# Input unit prices for the outlier and price band calculations.
UNIT_PRICES = f"""
    SELECT destinacion, num_item, pos_ncm, unidad_medida, fob / cant_unidad_medida AS unit_price
    FROM {ITEMS} WHERE pos_ncm IS NOT NULL AND unidad_medida IS NOT NULL AND fob > 0 AND cant_unidad_medida > 0
"""

UNIT_PRICE_OUTLIERS = f"""
    SELECT *, quantile_cont(unit_price, 0.25) OVER product AS q1_price,
           quantile_cont(unit_price, 0.75) OVER product AS q3_price,
           CASE WHEN q1_price - 1.5 * (q3_price - q1_price) - unit_price > 1e-6 * unit_price THEN 'low'
                WHEN unit_price - q3_price - 1.5 * (q3_price - q1_price) > 1e-6 * unit_price THEN 'high' END AS side
    FROM ({UNIT_PRICES}) WINDOW product AS (PARTITION BY pos_ncm, unidad_medida)
    QUALIFY count(*) OVER product >= 8 AND side IS NOT NULL
"""

IMPORT_PRICE_INDEX = f"""
    WITH RECURSIVE products AS (
        SELECT coalesce(sector_name, 'Otros') AS sector, pos_ncm, unidad_medida, {YEAR} AS year_no,
               sum(fob) AS usd, sum(cant_unidad_medida) AS quantity, usd / quantity AS price
        FROM {items("adu, destinacion, num_item", where="periodo >= '201901'")}
        LEFT JOIN sectors
          ON TRY_CAST(regexp_extract(pos_ncm, '^[0-9][0-9]') AS INTEGER) BETWEEN first_chapter AND last_chapter
        WHERE fob > 0 AND cant_unidad_medida > 0 AND unidad_medida IS NOT NULL AND NOT starts_with(pos_ncm, '2716')
        GROUP BY 1, 2, 3, 4
    ),
    years AS (
        SELECT n.sector, n.year_no, count(o.usd) AS matched_count,
               coalesce(sum(n.usd) FILTER (o.usd IS NOT NULL), 0) / sum(n.usd) AS coverage,
               sqrt(sum(n.price * o.quantity) / sum(o.usd)
                    * sum(n.usd) FILTER (o.usd IS NOT NULL) / sum(o.price * n.quantity)) AS price_ratio,
               sum(n.usd) FILTER (o.usd IS NOT NULL) / sum(o.usd) / price_ratio AS volume_ratio
        FROM products n LEFT JOIN products o
          ON n.pos_ncm = o.pos_ncm AND n.unidad_medida = o.unidad_medida AND n.year_no = o.year_no + 1
        GROUP BY 1, 2
    ),
    chained AS (
        SELECT *, CAST(100 AS DOUBLE) AS price_index FROM years WHERE matched_count = 0
        UNION ALL
        SELECT y.*, c.price_index * y.price_ratio
        FROM years y JOIN chained c ON y.sector = c.sector AND y.year_no = c.year_no + 1 AND y.matched_count > 0
    )
    FROM chained
"""

ORIGIN_SWITCHES = f"""
    WITH bought AS (
        SELECT nombre_importador AS importer, {NCM6} AS ncm6, {YEAR} AS year_no, trim(pais_origen, ' ') AS origin,
               sum(fob) AS usd
        FROM {ITEMS} WHERE fob > 0 AND importer IS NOT NULL AND pos_ncm IS NOT NULL AND origin <> '' GROUP BY ALL
    ),
    main AS (
        SELECT *, sum(usd) OVER (PARTITION BY importer, ncm6, year_no) AS total FROM bought
        QUALIFY row_number() OVER (PARTITION BY importer, ncm6, year_no ORDER BY {round_half_up("usd", 2)} DESC, origin) = 1
    )
    SELECT n.importer, n.ncm6, n.year_no, o.year_no AS previous_year, o.origin AS old_origin, n.origin AS new_origin,
           n.total AS fob_usd, o.usd / o.total AS old_share, n.usd / n.total AS new_share,
           NOT EXISTS (
               FROM bought b
               WHERE b.importer = n.importer AND b.ncm6 = n.ncm6 AND b.origin = n.origin AND b.year_no < n.year_no
           ) AS first_time
    FROM main n ASOF JOIN main o ON n.importer = o.importer AND n.ncm6 = o.ncm6 AND n.year_no > o.year_no
    WHERE n.origin <> o.origin
"""

IMPORTER_COHORTS = f"""
    WITH active AS (
        SELECT {restore_enye("upper(trim(nombre_importador, ' '))")} AS importer, {YEAR} AS year_no, sum(fob) AS usd
        FROM {MONTH_ITEMS} WHERE importer <> '' GROUP BY ALL
    ),
    calendar AS (
        SELECT *, CAST(unnest(generate_series(cohort_year, (SELECT max({YEAR}) FROM impo))) AS INTEGER) AS year_no
        FROM (SELECT importer, min(year_no) AS cohort_year FROM active GROUP BY importer)
    )
    SELECT cohort_year, c.year_no, count(*) AS cohort_size, count(n.year_no) AS active_count,
           count(n.year_no) FILTER (o.year_no IS NULL AND c.year_no > cohort_year) AS returned_count,
           count(o.year_no) FILTER (n.year_no IS NULL) AS lost_count, active_count / cohort_size AS retention,
           sum(n.usd) AS fob_usd
    FROM calendar c
    LEFT JOIN active n ON n.importer = c.importer AND n.year_no = c.year_no
    LEFT JOIN active o ON o.importer = c.importer AND o.year_no = c.year_no - 1
    GROUP BY 1, 2
"""
