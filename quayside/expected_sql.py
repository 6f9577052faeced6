"""Subqueries shared by the ``expected_sql`` modules.

Those modules define each query's expected result in DuckDB SQL over the tables in a data directory. They favour
readability over performance and share no logic with the Spark code that is tested against them.
"""

from quayside.sources.schema import HISTORY_COLUMNS

NCM6 = "left(replace(pos_ncm, '.', ''), 6)"
YEAR = "CAST(left(periodo, 4) AS INTEGER)"
MONTH = "CAST(strptime(periodo, '%Y%m') AS DATE)"
LAST_MONTH = f"(SELECT max({MONTH}) FROM impo)"
FILE_PERIOD = r"regexp_extract(file_path, '([0-9]{6})\.lst$', 1)"
DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def items(key: str, source: str = "impo", where: str = "true") -> str:
    """Build a subquery that groups by ``key`` and takes the max of every other column, with max FOB as ``fob``."""
    agg_exprs = ", ".join(
        f"max({name}) AS {name}"
        for name in HISTORY_COLUMNS
        if name not in key.split(", ")
    )
    return f"""(
        SELECT {key}, {agg_exprs}, max(fob_unitario_usd) AS fob
        FROM (SELECT * FROM {source} WHERE {where}) GROUP BY {key}
    )"""


def round_half_up(value: str, scale: int) -> str:
    """Build SQL that rounds a double half up using its decimal representation, matching Spark."""
    return f"CAST(round(CAST({value} AS DECIMAL(38, 8)), {scale}) AS DOUBLE)"


def round_to_dollars(value: str) -> str:
    return round_half_up(round_half_up(value, 2), 0)


def restore_enye(name: str) -> str:
    """Build SQL that restores corrupted enyes. Uses two passes because adjacent matches can overlap by one letter."""
    regex_args = r"'([A-Za-z])\?([A-Za-z])', '\1Ñ\2', 'g'"
    return f"regexp_replace(regexp_replace({name}, {regex_args}), {regex_args})"


def _parse_number(field_index: int) -> str:
    text = f"trim(f[{field_index}], ' ')"
    number = f"TRY_CAST({text} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{DECIMAL_PATTERN}') AND isfinite({number}) THEN {number} END"


ITEMS = items("destinacion, num_item")
MONTH_ITEMS = items("periodo, destinacion, num_item")

SPLIT_LINES = f"""(
    SELECT *, {FILE_PERIOD} AS periodo,
           line_no > 2 AND coalesce(regexp_full_match(trim(f[4], ' '), '[0-9]{{6}}'), false) AS is_record
    FROM (SELECT *, string_split(line_text, '''') AS f FROM report_lines)
)"""

RECORDS = f"""(
    SELECT periodo, nullif(f[1], '') AS adu, nullif(f[2], '') AS destinacion,
           TRY_CAST(round({_parse_number(3)}) AS INTEGER) AS num_item, f[4] AS fecha,
           nullif(f[5], '') AS nombre_importador, nullif(f[6], '') AS medio_transporte,
           nullif(f[7], '') AS unidad_medida, {_parse_number(8)} AS cant_unidad_medida,
           {_parse_number(9)} AS fob_unitario_usd, {_parse_number(10)} AS fob_total_usd, nullif(f[11], '') AS divisa,
           nullif(f[12], '') AS pais_origen, nullif(f[13], '') AS pais_procedencia, nullif(f[14], '') AS pos_ncm,
           nullif(f[15], '') AS arancel_concepto, {_parse_number(16)} AS arancel_monto, file_path, line_no, received_at
    FROM {SPLIT_LINES} WHERE is_record
)"""

WATCHED_CODES = r"""(
    SELECT DISTINCT left(regexp_extract(line_text, '^[\s\pZ]*([0-9]+)', 1), 6) AS code
    FROM watchlist_lines WHERE regexp_matches(line_text, '^[\s\pZ]*[0-9]{2}')
)"""

# Resolve every origin code found in either lookup table. Unmatched codes get default values after the outer join.
ORIGINS = r"""(
    SELECT coalesce(country_code, code) AS origin_code, iso3, map_name,
           CASE WHEN country_code IS NOT NULL THEN 'listed'
                WHEN starts_with(label, 'ZF') OR starts_with(label, 'Z.F') THEN 'zone' ELSE 'label' END AS resolved_by,
           CASE resolved_by WHEN 'listed' THEN country_name WHEN 'zone' THEN 'Zonas francas'
                ELSE coalesce(array_to_string(
                    [upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(label, '\pL+|\PL')], ''
                ), '') END AS known_origin,
           CASE resolved_by WHEN 'listed' THEN world_region WHEN 'zone' THEN 'Áreas especiales' END AS known_region,
           CASE resolved_by WHEN 'listed' THEN origin_group WHEN 'zone' THEN 'Áreas especiales' END AS known_group
    FROM countries
    FULL JOIN (SELECT code, trim(code_label, ' ') AS label FROM code_labels WHERE code_kind = 'country')
      ON code = country_code
)"""
ORIGIN_NAMES = """
    coalesce(known_origin, 'Sin Dato') AS origin, iso3, map_name,
    coalesce(known_region, 'Otros') AS world_region, coalesce(known_group, 'Resto del mundo') AS origin_group
"""


def lookup_label(code_kind: str, code: str, fallback: str | None = None) -> str:
    """Build SQL that looks up a code's official label, using ``fallback`` (by default the code) if there is none."""
    label_subquery = f"(SELECT code_label FROM code_labels book WHERE code_kind = '{code_kind}' AND book.code = {code})"
    return f"coalesce({label_subquery}, {fallback or code})"
