"""DuckDB reference queries that compute the expected results of the corpus queries expressible in SQL."""

from quayside.llm.quality import STOP_WORDS
from quayside.llm.queries import SITE_RULES
from quayside.llm.urls import DEFAULT_PATTERN_RULES

QUALITY_RULES = rf"""
    WITH split AS (
        SELECT doc_id, coalesce(text, '') AS t, regexp_extract_all(t, '[^ \t-\r]+') AS words,
               [line FOR line IN string_split(t, chr(10)) IF regexp_matches(line, '[^ \t-\r]')] AS lines
        FROM documents
    ),
    repeated AS (
        SELECT doc_id, count(DISTINCT start + step) AS covered
        FROM (
            FROM (SELECT doc_id, start, words[start:start + 2] AS gram FROM split, range(1, len(words) - 1) AS s(start))
            QUALIFY count(*) OVER (PARTITION BY doc_id, gram) > 1
        ), range(3) AS steps(step)
        GROUP BY doc_id
    ),
    counted AS (
        SELECT doc_id, len(words) AS n_words, length(regexp_replace(t, '[ \t-\r]', '', 'g')) AS word_chars,
               len(regexp_extract_all(t, '[#*$%&|<>]')) AS n_symbols,
               len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
               len(regexp_extract_all(t, '\p{{Lu}}')) AS capitals, len(lines) AS n_lines,
               len([word FOR word IN words IF lower(word) IN {tuple(sorted(STOP_WORDS))}]) AS stop_words,
               len([line FOR line IN lines IF regexp_matches(line, '^\s*[-*•‣◦]\s')]) AS bullets,
               len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[ \t\r]*$')]) AS unfinished
        FROM split LEFT JOIN repeated USING (doc_id)
    ),
    judged AS (
        SELECT *, concat_ws(
            ',',
            if(n_words < 50, 'length', NULL),
            if(2 * n_repeat_words > n_words, 'repeated_words', NULL),
            if(word_chars NOT BETWEEN 3 * n_words AND 12 * n_words, 'word_length', NULL),
            if(10 * n_symbols > n_words, 'symbols', NULL),
            if(2 * capitals > word_chars, 'capitals', NULL),
            if(25 * stop_words < n_words, 'stop_words', NULL),
            if(2 * n_dup_lines > n_lines, 'repeated_lines', NULL),
            if(10 * bullets > 9 * n_lines, 'bullet_lines', NULL),
            if(10 * unfinished > 3 * n_lines, 'unfinished_lines', NULL)
        ) AS broken_rules
        FROM counted
    )
    SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
           n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed, broken_rules = '' AS kept, broken_rules
    FROM judged
"""

URL_FILTERS = rf"""
    WITH addresses AS (
        SELECT page_id, coalesce(url, '') AS address, lower(regexp_extract(address, '://([^/?#]*)', 1)) AS host,
               regexp_extract(address, '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    ),
    fitting AS (
        SELECT page_id, verdict, rule, NULL AS pattern
        FROM addresses, (VALUES {", ".join(map(str, SITE_RULES))}) AS sites(verdict, rule)
        WHERE ends_with('.' || host, '.' || split_part(rule, '/', 1)) AND starts_with(path, regexp_extract(rule, '/.*'))
        UNION ALL
        SELECT page_id, verdict, NULL, pattern
        FROM addresses, (VALUES {", ".join(map(str, DEFAULT_PATTERN_RULES))}) AS patterns(verdict, pattern)
        WHERE regexp_replace(lower(address), '[a-z0-9]+', '<\0>', 'g')
              LIKE '%' || replace(regexp_replace(pattern, '[a-z0-9]+', '<\0>', 'g'), '*', '%') || '%'
    )
    SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict, pattern
    FROM addresses LEFT JOIN fitting USING (page_id)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC, length(pattern) DESC, pattern DESC) = 1
"""


def _build_shingles_sql(table: str, key: str) -> str:
    normalized_text = r"regexp_replace(lower(text), '[\x{3040}-\x{9FFF}]', ' \0 ', 'g')"
    return rf"""(
        SELECT DISTINCT {key}, unnest([words[start:start + 4] FOR start IN range(1, len(words) - 3)]) AS shingle
        FROM (SELECT {key}, regexp_extract_all({normalized_text}, '[\pL\pN\pM]+') AS words FROM {table})
    )"""


BENCHMARK_DECONTAMINATION = f"""
    WITH wanted AS (SELECT *, count(*) OVER (PARTITION BY item_id) AS size FROM {_build_shingles_sql("benchmark", "item_id")}),
    found AS (
        SELECT doc_id, item_id, count(*) / max(size) AS share
        FROM {_build_shingles_sql("documents", "doc_id")} JOIN wanted USING (shingle) GROUP BY 1, 2 HAVING share >= 0.8
    )
    SELECT doc_id, count(item_id) > 0 AS contaminated, count(item_id) AS n_items,
           coalesce(max(share), 0) AS containment, coalesce(string_agg(item_id, ',' ORDER BY item_id), '') AS items
    FROM documents LEFT JOIN found USING (doc_id) GROUP BY doc_id
"""
