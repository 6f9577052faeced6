"""Brute-force DuckDB reference queries for the exact models. Suitable for small tables only."""

from quayside.expected_sql import ITEMS, NCM6, round_to_dollars

IMPORTER_NAME_CLUSTERS = r"""
    WITH RECURSIVE names AS (
        SELECT nombre_importador AS importer, count(*) AS row_count,
               regexp_replace(replace(upper(nombre_importador), '?', 'Ñ'), '[^\pL\p{Nd}]', '', 'g') AS form
        FROM impo WHERE nombre_importador IS NOT NULL GROUP BY nombre_importador
    ),
    forms AS (SELECT DISTINCT form FROM names),
    links AS (
        SELECT a.form AS one, b.form AS other
        FROM forms a JOIN forms b ON length(b.form) BETWEEN length(a.form) - 1 AND length(a.form) + 1
        WHERE least(length(one), length(other)) >= 10 AND (one[:4] = other[:4] OR one[-4:] = other[-4:])
          AND len([place FOR place IN range(1, length(one) + 2) IF
                   one[:place - 1] = other[:place - 1]
                   AND (one[place + 1:] IN (other[place + 1:], other[place:]) OR one[place:] = other[place + 1:])]) > 0
    ),
    reached AS (
        SELECT form, form AS other FROM forms
        UNION SELECT form, links.other FROM reached JOIN links ON reached.other = links.one
    )
    SELECT importer, first(importer) OVER (PARTITION BY cluster ORDER BY row_count DESC, importer) AS canonical_name,
           count(*) OVER (PARTITION BY cluster) AS cluster_size, row_count
    FROM names JOIN (SELECT form, min(other) AS cluster FROM reached GROUP BY form) USING (form)
"""

MERGED_TOP_IMPORTERS = f"""
    SELECT CAST(row_number() OVER (ORDER BY fob_usd DESC, importer) AS INTEGER) AS rank_no, *
    FROM (
        SELECT canonical_name AS importer, cluster_size AS spelling_count, {round_to_dollars("sum(fob)")} AS fob_usd,
               count(*) AS item_count
        FROM {ITEMS} JOIN ({IMPORTER_NAME_CLUSTERS}) clusters ON nombre_importador = clusters.importer GROUP BY 1, 2
    )
    QUALIFY rank_no <= 20
"""

SIMILAR_IMPORTERS = f"""
    WITH baskets AS (
        SELECT *, count(*) OVER (PARTITION BY importer) AS size
        FROM (SELECT DISTINCT nombre_importador AS importer, {NCM6} AS ncm6 FROM impo)
        WHERE importer IS NOT NULL AND ncm6 IS NOT NULL QUALIFY size >= 5
    )
    SELECT a.importer AS importer_a, b.importer AS importer_b, count(*) AS shared_count,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM baskets a JOIN baskets b ON a.ncm6 = b.ncm6 AND a.importer < b.importer
    GROUP BY a.importer, b.importer, a.size, b.size HAVING similarity >= 0.5
"""
