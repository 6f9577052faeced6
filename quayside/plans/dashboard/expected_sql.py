"""DuckDB reference queries that define the expected results of the dashboard's outputs and sheets."""

from quayside.expected_sql import (
    LAST_MONTH,
    MONTH,
    ORIGIN_NAMES,
    ORIGINS,
    RECORDS,
    YEAR,
    items,
    round_half_up,
)

# ``named`` holds every item with a non-null FOB; ``goods`` is the subset that excludes electricity.
_ITEMS_CTE = f"""
    WITH coded AS (
        SELECT *, {MONTH} AS month_start, {YEAR} AS year_no, datediff('month', {MONTH}, {LAST_MONTH}) AS age,
               coalesce(starts_with(pos_ncm, '2716'), false) AS is_electricity,
               CASE WHEN regexp_matches(pos_ncm, '^[0-9][0-9]') THEN CAST(left(pos_ncm, 2) AS INTEGER) END AS number
        FROM {items("adu, destinacion, num_item", where="periodo >= '201901'")} WHERE fob IS NOT NULL
    ),
    named AS (
        SELECT month_start, year_no, is_electricity, fob, coalesce(left(pos_ncm, 2), '') AS chapter_code,
               CASE WHEN age < 12 THEN fob END AS recent, CASE WHEN age BETWEEN 12 AND 23 THEN fob END AS previous,
               CASE WHEN number IS NULL THEN 'Sin dato' ELSE coalesce(chapter_name, 'Otros') END AS chapter,
               coalesce(sector_name, 'Otros') AS sector, coalesce(mode_name, 'Sin informar') AS mode_name,
               coalesce(mode_group, 'Otras y sin informar') AS mode_group, {ORIGIN_NAMES}
        FROM coded
        LEFT JOIN chapters ON number = chapter_no
        LEFT JOIN sectors ON number BETWEEN first_chapter AND last_chapter
        LEFT JOIN transport_modes ON trim(medio_transporte, ' ') = mode_code
        LEFT JOIN {ORIGINS} ON trim(pais_origen, ' ') = origin_code
    ),
    goods AS (SELECT * FROM named WHERE NOT is_electricity),
    selectable AS (SELECT * FROM goods UNION ALL SELECT * REPLACE ('Todos los orígenes' AS origin) FROM goods)
"""
_RECENT_SHARE = "sum(recent) / nullif((SELECT sum(recent) FROM goods), 0)"


def _ranking_sql(dimension: str, limit: int) -> str:
    return f"""(
        SELECT {dimension}, {_RECENT_SHARE} AS overall_share,
               CAST(row_number() OVER (ORDER BY sum(recent) DESC, {dimension}) AS INTEGER) AS {dimension}_no
        FROM goods WHERE recent IS NOT NULL GROUP BY {dimension} QUALIFY {dimension}_no <= {limit}
    )"""


def _share_sql(measure: str, partition_by: str) -> str:
    return f"sum({measure}) / nullif(sum(sum({measure})) OVER (PARTITION BY {partition_by}), 0)"


DASHBOARD_EXTRACT = f"""{_ITEMS_CTE}
    SELECT month_start, sector, chapter, chapter_code, origin, map_name, world_region, origin_group, mode_name,
           mode_group, {round_half_up("sum(fob) FILTER (NOT is_electricity)", 2)} AS fob_usd,
           nullif(count(*) FILTER (NOT is_electricity), 0) AS item_count,
           {round_half_up("sum(recent) FILTER (NOT is_electricity)", 2)} AS fob_recent_usd,
           {round_half_up("sum(previous) FILTER (NOT is_electricity)", 2)} AS fob_previous_usd,
           {round_half_up("sum(fob) FILTER (NOT is_electricity AND year_no = 2019)", 2)} AS fob_2019_usd,
           {round_half_up("sum(fob) FILTER (is_electricity)", 2)} AS electricity_usd
    FROM named GROUP BY ALL
"""

DASHBOARD_RUN_FIGURES = f"""{_ITEMS_CTE},
    scopes AS (
        SELECT left(periodo, 4) AS scope, count(*) AS source_rows FROM impo WHERE periodo >= '201901' GROUP BY 1
        UNION ALL SELECT 'total', count(*) FROM impo WHERE periodo >= '201901'
    )
    SELECT scope, source_rows, count(fob) AS item_count, count(*) FILTER (is_electricity) AS electricity_items,
           {round_half_up("coalesce(sum(fob) FILTER (is_electricity), 0) / 1e6", 1)} AS electricity_musd,
           {round_half_up("coalesce(sum(fob) FILTER (NOT is_electricity), 0) / 1e6", 1)} AS fob_musd,
           count(DISTINCT map_name) AS mapped_countries,
           coalesce(sum(fob) FILTER (NOT is_electricity AND map_name IS NULL AND world_region <> 'Áreas especiales'), 0)
               / nullif(sum(fob) FILTER (NOT is_electricity), 0) AS unmapped_share
    FROM scopes LEFT JOIN named ON scope IN ('total', CAST(year_no AS VARCHAR)) GROUP BY ALL
"""

DASHBOARD_KPIS = f"""{_ITEMS_CTE}, main_origin AS {_ranking_sql("origin", 1)}, main_sector AS {_ranking_sql("sector", 1)}
    SELECT sum(recent) / 1e9 AS recent_bn, sum(recent) / nullif(sum(previous), 0) - 1 AS variation,
           (SELECT origin FROM main_origin) AS top_origin, (SELECT overall_share FROM main_origin) AS top_origin_share,
           (SELECT sector FROM main_sector) AS top_sector, (SELECT overall_share FROM main_sector) AS top_sector_share
    FROM goods
"""

DASHBOARD_MONTHLY_EVOLUTION = f"""{_ITEMS_CTE}
    SELECT month_start,
           ['enero', 'febrero', 'marzo', 'abril', 'mayo', 'junio', 'julio', 'agosto', 'septiembre', 'octubre',
            'noviembre', 'diciembre'][month(month_start)] || ' de ' || year(month_start) AS month_text,
           sum(fob) / 1e9 AS fob_bn, avg(sum(fob) / 1e9) OVER (ORDER BY month_start ROWS 11 PRECEDING) AS moving_avg_bn,
           count(*) / 1e3 AS items_k, short_name AS milestone
    FROM goods LEFT JOIN milestones ON milestone_date = month_start GROUP BY month_start, short_name
"""

DASHBOARD_ORIGIN_EVOLUTION = f"""{_ITEMS_CTE}
    SELECT origin, month_start, sum(fob) / 1e9 AS fob_bn,
           avg(sum(fob) / 1e9) OVER (PARTITION BY origin ORDER BY month_start ROWS 11 PRECEDING) AS moving_avg_bn
    FROM goods GROUP BY origin, month_start
"""

DASHBOARD_TOP_ORIGINS = f"""{_ITEMS_CTE}
    SELECT origin_no AS rank_no, origin, min(origin_group) AS origin_group, sum(recent) / 1e9 AS recent_bn,
           overall_share AS fob_share
    FROM goods JOIN {_ranking_sql("origin", 12)} USING (origin) GROUP BY ALL
"""

DASHBOARD_TOP_SECTORS = f"""{_ITEMS_CTE},
    cells AS (
        SELECT origin, sector, sum(recent) / 1e9 AS recent_bn, {_share_sql("recent", "origin")} AS fob_share
        FROM selectable WHERE recent IS NOT NULL GROUP BY origin, sector
    )
    SELECT origin, sector, sector_no, recent_bn, fob_share FROM cells JOIN {_ranking_sql("sector", 7)} USING (sector)
"""

DASHBOARD_TRANSPORT_RANKING = f"""{_ITEMS_CTE}
    SELECT CAST(row_number() OVER (ORDER BY sum(recent) DESC, mode_group) AS INTEGER) AS rank_no, mode_group,
           sum(recent) / 1e9 AS recent_bn, {_RECENT_SHARE} AS fob_share
    FROM goods WHERE recent IS NOT NULL GROUP BY mode_group
"""

DASHBOARD_ORIGIN_DRILLDOWN = f"""{_ITEMS_CTE},
    cards AS (SELECT origin, sum(recent) AS all_recent, sum(previous) AS all_previous FROM selectable GROUP BY 1)
    SELECT origin, mode_group, sum(recent) / 1e9 AS recent_bn, all_recent / 1e9 AS origin_recent_bn,
           sum(recent) / nullif(all_recent, 0) AS fob_share,
           all_recent / nullif(all_previous, 0) - 1 AS origin_variation
    FROM selectable JOIN cards USING (origin) WHERE recent IS NOT NULL
    GROUP BY origin, mode_group, all_recent, all_previous
"""

DASHBOARD_ORIGIN_MAP = f"""{_ITEMS_CTE}
    SELECT map_name, min(origin) AS origin, sum(recent) / 1e9 AS recent_bn, {_RECENT_SHARE} AS fob_share
    FROM goods WHERE map_name IS NOT NULL GROUP BY map_name
"""

DASHBOARD_WINNERS_LOSERS = f"""{_ITEMS_CTE}
    SELECT *, 100 * (recent_share - share_2019) AS change_points,
           CASE WHEN change_points >= 0 THEN 'Ganó peso' ELSE 'Perdió peso' END AS direction
    FROM (
        SELECT origin, {_RECENT_SHARE} AS recent_share,
               sum(fob) FILTER (year_no = 2019) / nullif((SELECT sum(fob) FROM goods WHERE year_no = 2019), 0)
                   AS share_2019
        FROM goods GROUP BY origin
    )
    WHERE change_points IS NOT NULL ORDER BY abs(change_points) DESC, origin LIMIT 14
"""

DASHBOARD_PARTNER_SHARE_BY_YEAR = f"""{_ITEMS_CTE}
    SELECT *, CASE WHEN year_no = (SELECT max(year_no) FROM goods) THEN fob_share END AS latest_share
    FROM (SELECT year_no, origin_group, {_share_sql("fob", "year_no")} AS fob_share FROM goods GROUP BY 1, 2)
    WHERE origin_group NOT IN ('Áreas especiales', 'Resto del mundo')
"""

DASHBOARD_SELECTION_EVOLUTION = f"""{_ITEMS_CTE}
    SELECT dimension_name, selection, month_start, sum(fob) / 1e6 AS fob_mn
    FROM (
        SELECT 'origin' AS dimension_name, origin AS selection, month_start, fob FROM selectable
        UNION ALL SELECT 'sector', sector, month_start, fob FROM goods
        UNION ALL SELECT 'sector', 'Todos los rubros', month_start, fob FROM goods
    )
    GROUP BY ALL
"""

DASHBOARD_PRODUCT_TREE = f"""{_ITEMS_CTE}
    SELECT sector, chapter, sum(recent) / 1e9 AS recent_bn, {_RECENT_SHARE} AS fob_share
    FROM goods WHERE recent IS NOT NULL GROUP BY sector, chapter
"""

DASHBOARD_SECTOR_BY_PARTNER = f"""{_ITEMS_CTE}
    SELECT sector, origin_group, sector_no, sum(recent) / 1e9 AS recent_bn, {_share_sql("recent", "sector")} AS fob_share
    FROM goods JOIN {_ranking_sql("sector", 10)} USING (sector) WHERE recent IS NOT NULL GROUP BY 1, 2, 3
"""

DASHBOARD_CHAPTER_CHANGES = f"""{_ITEMS_CTE}
    SELECT chapter, sum(recent) AS recent_usd, sum(previous) AS previous_usd,
           recent_usd / nullif(previous_usd, 0) - 1 AS variation,
           CASE WHEN variation >= 0 THEN 'Subió' ELSE 'Bajó' END AS direction
    FROM goods GROUP BY chapter HAVING sum(recent) >= 0.015 * (SELECT sum(recent) FROM goods)
"""

DASHBOARD_TRANSPORT_BY_YEAR = f"""{_ITEMS_CTE}
    SELECT year_no, mode_group, {_share_sql("fob", "year_no")} AS fob_share,
           list_position(['Acuática', 'Terrestre', 'Aérea', 'Ductos', 'Otras y sin informar'], mode_group) AS display_no
    FROM goods GROUP BY year_no, mode_group
"""

DASHBOARD_REGION_BY_TRANSPORT = f"""{_ITEMS_CTE}
    SELECT world_region, mode_group, sum(recent) / 1e9 AS recent_bn, {_share_sql("recent", "world_region")} AS fob_share
    FROM goods WHERE recent IS NOT NULL AND world_region <> 'Otros' GROUP BY world_region, mode_group
"""

_MONTH_COLUMNS = ", ".join(
    f"sum(fob) FILTER (month(month_start) = {month_no}) / 1e9 AS {month_name}_bn"
    for month_no, month_name in enumerate(
        "jan feb mar apr may jun jul aug sep oct nov dec".split(), start=1
    )
)
DASHBOARD_CALENDAR = (
    f"{_ITEMS_CTE} SELECT year_no, {_MONTH_COLUMNS} FROM goods GROUP BY year_no"
)

DASHBOARD_VALUE_PER_ITEM = f"""{_ITEMS_CTE}
    SELECT mode_group, count(recent) AS item_count, avg(recent) AS per_item_usd
    FROM goods WHERE mode_group <> 'Ductos' GROUP BY mode_group
"""

DASHBOARD_ELECTRICITY_VS_FUELS = f"""{_ITEMS_CTE}
    SELECT year_no, sum(fob) FILTER (NOT is_electricity AND sector = 'Combustibles') / 1e9 AS fuels_bn,
           sum(fob) FILTER (is_electricity) / 1e9 AS electricity_bn,
           CASE WHEN electricity_bn > fuels_bn THEN electricity_bn END AS above_bn
    FROM named GROUP BY year_no
"""


def _short_month_sql(date_expr: str) -> str:
    return f"string_split('ene feb mar abr may jun jul ago sep oct nov dic', ' ')[month({date_expr})] || ' ' || year({date_expr})"


DASHBOARD_PUBLISH = f"""{_ITEMS_CTE},
    shown AS (
        SELECT 'overview' AS page_name, CAST(month_start AS VARCHAR) AS member, fob, month_start FROM goods
        UNION ALL SELECT 'origins', map_name, fob, month_start FROM goods WHERE map_name IS NOT NULL
        UNION ALL SELECT 'products', sector, fob, month_start FROM goods WHERE recent IS NOT NULL
        UNION ALL SELECT 'logistics', year_no || mode_group, fob, month_start FROM goods
        UNION ALL SELECT 'method', CAST(year_no AS VARCHAR), fob, month_start FROM named WHERE is_electricity
    )
    SELECT page_name, count(DISTINCT member) AS group_count, sum(fob) AS fob_usd,
           replace(format('{{:,}}', count(fob)), ',', '.') AS items_text,
           {_short_month_sql("min(month_start)")} || ' a ' || {_short_month_sql("max(month_start)")} AS span_text
    FROM unnest(['overview', 'origins', 'products', 'logistics', 'method']) AS pages(page_name)
    LEFT JOIN shown USING (page_name) GROUP BY page_name
"""

DASHBOARD_CROSS_FILTER = f"""{_ITEMS_CTE},
    chosen AS (FROM goods WHERE origin IN ('Melxalia', 'Zitavia')),
    members AS (
        SELECT sheet_name, member_name, sum(recent) AS usd, count(DISTINCT origin) AS origins, min(origin) AS sole
        FROM (
            SELECT 'transport' AS sheet_name, mode_group AS member_name, * FROM chosen
            UNION ALL SELECT 'sector', sector, * FROM chosen SEMI JOIN {_ranking_sql("sector", 7)} USING (sector)
        )
        GROUP BY ALL HAVING usd IS NOT NULL
    )
    SELECT 'month' AS sheet_name, strftime(month_start, '%Y%m') AS member_name, sum(fob) / 1e9 AS fob_bn,
           avg(sum(fob) / 1e9) OVER (ORDER BY month_start ROWS 11 PRECEDING) AS moving_avg_bn, NULL AS fob_share
    FROM chosen GROUP BY month_start
    UNION ALL
    SELECT sheet_name, member_name, usd / 1e9, NULL,
           usd / nullif((SELECT sum(recent) FROM goods WHERE origins > 1 OR origin = sole), 0)
    FROM members
"""

_RESTATED = f"""(
    SELECT * EXCLUDE (file_path, line_no, received_at) FROM {RECORDS}
    UNION ALL FROM impo WHERE periodo NOT IN (SELECT periodo FROM {RECORDS})
)"""
DASHBOARD_RESTATEMENT = f"""
    WITH restated AS {_RESTATED}
    SELECT periodo, coalesce(left(pos_ncm, 2), '') AS chapter_code, sum(fob) FILTER (NOT is_new) AS old_fob_usd,
           sum(fob) FILTER (is_new) AS fob_usd, nullif(count(*) FILTER (is_new), 0) AS item_count,
           sum(fob) FILTER (is_new AND datediff('month', {MONTH}, last_month) < 12) AS fob_recent_usd
    FROM (
        SELECT false AS is_new, * FROM {items("adu, destinacion, num_item", "impo", "periodo >= '201901'")}
        UNION ALL SELECT true, * FROM {items("adu, destinacion, num_item", "restated", "periodo >= '201901'")}
    ), (SELECT max({MONTH}) AS last_month FROM restated)
    WHERE fob IS NOT NULL AND NOT coalesce(starts_with(pos_ncm, '2716'), false) GROUP BY 1, 2
"""
