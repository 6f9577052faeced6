"""DuckDB reference queries that define the expected results of the pre-load checks."""

from quayside.expected_sql import SPLIT_LINES

_LINKS = r"""(
    SELECT page_id, fetched_at, link, place, left(right(link, 10), 6) AS periodo
    FROM listing_pages,
         unnest(regexp_extract_all(html, '(?i)href=["'']([^"'']*download\.aspx\?filename=[0-9]{6}\.zip)["'']', 1))
             WITH ORDINALITY AS found(link, place)
)"""

# Archive members that are import reports or aggregated reports.
REPORT_MEMBERS = """(
    SELECT *, contains(name, 'agregado') AS is_aggregated,
           NOT is_aggregated AND regexp_replace(name, '[^0-9]', '', 'g') = periodo AS is_detailed
    FROM (SELECT *, lower(string_split(member_path, '/')[-1]) AS name FROM archive_members)
    WHERE starts_with(name, 'impo') AND right(name, 4) IN ('.lst', '.txt')
)"""

# This query does not resolve dot segments; the tests check those links against Python's URL library.
LISTING_LINKS = f"""
    SELECT page_id, periodo,
           CASE WHEN regexp_matches(link, '^[A-Za-z][A-Za-z0-9+.-]*:') THEN link
                WHEN starts_with(link, '//') THEN 'https:' || link
                WHEN starts_with(link, '/') THEN 'https://aduana.example' || link
                ELSE 'https://aduana.example/' || link END AS url,
           link_count, right(periodo, 2) BETWEEN '01' AND '12' AS valid_month
    FROM (SELECT page_id, periodo, arg_max(link, place) AS link, count(*) AS link_count FROM {_LINKS} GROUP BY ALL)
"""

DOWNLOAD_PLAN = f"""
    WITH links AS {_LINKS}, reports AS {REPORT_MEMBERS},
    published AS (
        SELECT DISTINCT periodo FROM links
        WHERE page_id = (SELECT page_id FROM links ORDER BY fetched_at DESC, page_id DESC LIMIT 1)
    ),
    detailed AS (
        SELECT periodo, arg_min(member_path, member_no) AS member_path FROM reports WHERE is_detailed GROUP BY periodo
    )
    SELECT periodo, member_path,
           CASE WHEN periodo IN (SELECT periodo FROM impo) THEN 'loaded'
                WHEN periodo NOT IN (SELECT periodo FROM archive_members) THEN 'no_archive'
                WHEN member_path IS NOT NULL AND periodo > (SELECT coalesce(max(periodo), '') FROM impo) THEN 'due'
                WHEN member_path IS NOT NULL THEN 'backfill'
                WHEN periodo IN (SELECT periodo FROM reports WHERE is_aggregated) THEN 'aggregated_only'
                ELSE 'no_report' END AS verdict
    FROM published LEFT JOIN detailed USING (periodo)
"""

REPORT_LINE_AUDIT = rf"""
    WITH classified AS (
        SELECT *,
               CASE WHEN line_no <= 2 THEN 'header' WHEN is_record THEN 'record'
                    WHEN trim(line_text, ' ') = '' THEN 'blank'
                    WHEN regexp_full_match(trim(line_text, ' '), '[0-9]{{1,18}} rows selected\.') THEN 'footer'
                    WHEN min(line_no) OVER (PARTITION BY file_path, line_text) <= 2 THEN 'header'
                    ELSE 'rejected' END AS kind
        FROM {SPLIT_LINES}
    )
    SELECT file_path, count(*) AS line_count, count(*) FILTER (kind = 'record') AS record_count,
           count(*) FILTER (kind = 'record' AND len(f) < 16) AS short_count,
           count(*) FILTER (kind = 'record' AND len(f) > 16) AS long_count,
           count(*) FILTER (kind = 'blank') AS blank_count, count(*) FILTER (kind = 'rejected') AS rejected_count,
           CAST(split_part(trim(arg_max(line_text, line_no) FILTER (kind = 'footer')), ' ', 1) AS BIGINT)
               AS declared_count,
           coalesce(declared_count = record_count + rejected_count, false) AS is_complete
    FROM classified GROUP BY file_path
"""

ARRIVAL_ORDER_CHECK = f"""
    SELECT periodo, count(*) AS record_count, count(*) FILTER (periodo < period_before) AS period_descents,
           count(*) FILTER (periodo = period_before AND f[2] < declaration_before) AS declaration_descents
    FROM (
        SELECT *, lag(periodo) OVER arrival AS period_before, lag(f[2]) OVER arrival AS declaration_before
        FROM {SPLIT_LINES} WHERE is_record WINDOW arrival AS (ORDER BY received_at, file_path, line_no)
    )
    GROUP BY periodo
"""
