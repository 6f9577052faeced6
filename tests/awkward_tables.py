"""Test tables full of edge cases that are rare in real data: nulls, ties, conflicts, zeros and malformed values.

All data, including the corrupted report lines, is synthetic. Amounts are multiples of 0.25, so floating-point
sums are exact in any order and ties are preserved.
"""

import random
from datetime import date
from pathlib import Path

from tests.builders import (
    HEADER,
    make_file_lines,
    make_report_line,
    utc_datetime,
    make_row,
    write_tables,
)

PERIODS = [
    "201801",
    "201901",
    "201906",
    "202301",
    "202312",
    "202401",
    "202403",
    "202501",
    "202503",
    "202601",
    "202602",
]
COLUMN_VALUES = {
    "adu": ["002", "041", "075", "999"],
    "nombre_importador": [
        None,
        "",
        " ",
        "COMPA?IA VOLTREMIX S.A.",
        "Compañia Voltremix SA",
        " COMPA?IA VOLTREMIX S.A. ",
        "COMPA?IA VOLTREMIK S.A.",
        "COMPA?IA VOLTREMI S.A.",
        "?A?O?A?",
        "NU?EZ ANA",
        "PEREZ SAÑUDO",
        "ÑCORP",
        'TALLER "SUR", S.R.L.',
        "ÉXITO inc.",
        "100%_\\ LTDA",
        "𝒵ETA SAS",
        "ＺETA SAS",
        "SOSA",
    ],
    "medio_transporte": [None, "", " ", "8", " 8", "2", "4", "D", "X", "Z"],
    "unidad_medida": [None, "01", "01", "01", "01", "07", "08", " 07", "99"],
    "cant_unidad_medida": [None, 0.0, -1.0, 1.0, 1.0, 2.0, 3.0],
    "fob_unitario_usd": [
        None,
        0.0,
        -8.0,
        0.25,
        96.0,
        100.0,
        100.0,
        100.5,
        104.0,
        112.0,
        128.0,
        4e6,
    ],
    "fob_total_usd": [None, 0.0, 100.0, 101.0, 101.25, 200.5],
    "divisa": [None, "DOL", "EUR"],
    "pais_origen": [
        None,
        "",
        " ",
        "372",
        "372",
        "372",
        " 372",
        "203",
        "204",
        "310",
        "250",
        "251",
        "252",
        "600",
        "999",
    ],
    "pais_procedencia": [None, "", "372", "372 ", "203", "999"],
    "pos_ncm": [
        None,
        "",
        "8",
        "85",
        "S/D",
        "+1",
        "0101.10.00",
        "2710.12.00",
        "2716.00.00",
        "4015.12.00",
        "40151200",
        "7701.00.00",
        "8504.40.10",
        "8504.40.10",
        "8504.40.10",
        "85044010",
        "8504.40.10.900K",
        "8517.12.00",
        "9801.00.00",
        "9901.00.00",
    ],
    "arancel_concepto": [None, "", "010", "011", "415"],
    "arancel_monto": [None, 0.0, -3.25, 7.5, 21.0],
}
NUMERIC_STRINGS = [
    "",
    "   ",
    "#####",
    "N/D",
    "12,50",
    ".50",
    "5.",
    "+7",
    " 1.25E+02 ",
    "1e",
    "NaN",
    "Infinity",
    "1d",
    "0x1p3",
    "\t4",
    "2.5",
    "-2.5",
    "3.0",
    "99999999999",
    "١٢",
]
LINK_TEMPLATE = "/datos/download.aspx?filename={}.zip"

LOOKUP_TABLES = {
    "code_labels": [
        ("country", "372", "NORLANDIA "),
        ("country", "203", "SURIA"),
        ("country", "204", "SURIA"),
        ("country", "251", " ZF PUERTO"),
        ("country", "252", "zf.o'río (peñón-2a)"),
        ("country", "600", "NORLANDIA"),
        ("office", "002", "CENTRAL"),
        ("office", "041", "CENTRAL"),
        ("unit", "01", "KILO"),
        ("unit", "07", "UNIDAD"),
        ("unit", "08", "UNIDAD"),
        ("transport", "8", "BUQUE"),
        ("tax", "010", "DERECHOS"),
        ("tax", "999", "OTRO"),
    ],
    "countries": [
        ("372", "Norlandia", "NOR", "Northland", "Asia", "Norlandia"),
        ("203", "Suria", "SUR", "Southland", "América", "Bloque"),
        ("204", "Suria Insular", "SUR", "Southland", "América", "Resto del mundo"),
        ("310", "Estia", "EST", "Eastland", "Otros", "Bloque"),
        ("250", "Reimportación", None, None, "Áreas especiales", "Áreas especiales"),
    ],
    "chapters": [
        (1, "Animales"),
        (27, "Energía"),
        (40, "Caucho"),
        (85, "Eléctricos"),
        (98, "Varios"),
        (99, "Varios"),
    ],
    "sectors": [
        (1, 24, "Agro"),
        (27, 27, "Combustibles"),
        (28, 40, "Química"),
        (72, 85, "Máquinas"),
    ],
    "transport_modes": [
        ("8", "Buque", "Acuática"),
        ("2", "Avión", "Aérea"),
        ("4", "Camión", "Terrestre"),
        ("D", "Ducto", "Ductos"),
        ("X", "Cohete", "Espacial"),
    ],
    "milestones": [
        (date(2023, 12, 1), "Cambio", "Cambio de reglas"),
        (date(2020, 1, 1), "Pausa", "Mes sin datos"),
    ],
    "watchlist_lines": list(
        enumerate(
            [
                "# 271012",
                "",
                "8",
                "85",
                "850",
                " 850440 nota",
                "\t85044010",
                "8504.40",
                "401512;",
                "123456",
            ],
            1,
        )
    ),
    "listing_pages": [
        (
            1,
            utc_datetime(2026, 1, 1),
            "u",
            f'<a href="{LINK_TEMPLATE.format("202512")}">',
        ),
        (
            2,
            utc_datetime(2026, 5, 1),
            "u",
            f"<a href='{LINK_TEMPLATE.format('201901')}'> {LINK_TEMPLATE.format('201902')}",
        ),
        (
            3,
            utc_datetime(2026, 5, 1),
            "u",
            "".join(
                f'<a href="{LINK_TEMPLATE.format(m)}">'
                for m in (201802, 201803, 201809, 202602, 202603, 202604, 202613)
            )
            + '<a HREF="//espejo.example/Download.ASPX?FileName=202603.ZIP">'
            + '<a href="download.aspx?filename=202605.zip">'
            + '<a href="download.aspx?filename=2026061.zip"><a href = "download.aspx?filename=202607.zip">',
        ),
        (4, utc_datetime(2026, 6, 1), "u", "<p>Error</p>"),
        (5, utc_datetime(2026, 7, 1), "u", None),
    ],
    "archive_members": [
        ("201802", 1, "IMPO_AGREGADO_2018_2.TXT", 1),
        ("201803", 1, "impo_201804.lst", 1),
        ("201803", 2, "impo/total_impo_201803.lst", 1),
        ("201809", 1, "impo_201809.lst.bak", 1),
        ("201809", 2, "agregado2/IMPO_2018_09.LST", 1),
        ("201809", 3, "impo_201809.txt", 1),
        ("202602", 1, "impo_agregado_202602.lst", 1),
        ("202603", 1, "impo_202603.lst", 1),
        ("202603", 2, "impo_202603.lst", 1),
    ],
    "importer_reviews": [
        (1, "sosa", True, utc_datetime(2024, 1, 1)),
        (2, " SOSA", False, utc_datetime(2024, 1, 1)),
        (3, "SOSA", None, utc_datetime(2026, 2, 1)),
        (4, "ÉXITO INC.", True, utc_datetime(2025, 12, 31, 23, 59)),
        (5, "NU?EZ ANA", False, utc_datetime(2026, 1, 1)),
        (6, "NADIE", None, utc_datetime(2025, 1, 1)),
    ],
}


def write_edge_case_tables(folder: Path, seed: int = 7, item_count: int = 900) -> str:
    rng = random.Random(seed)
    history = [
        tax_row
        for _ in range(item_count)
        for tax_row in _generate_item_rows(rng, rng.choice(PERIODS))
    ]
    return write_tables(
        folder, impo=history, report_lines=_generate_report_lines(rng), **LOOKUP_TABLES
    )


def _generate_item_rows(rng: random.Random, period: str) -> list[dict]:
    """Generate one item's rows, which may conflict. The key space is small, so items recur across months and offices."""
    declaration = (
        rng.choice(["25002IC01", "24041IC06", "X?075IT14"]) + f"{rng.randrange(40):03d}"
    )
    fields = {name: rng.choice(values) for name, values in COLUMN_VALUES.items()}
    record_period = rng.choice(
        [period, period, f" {period} ", "201712", "202513", "202500", "202712"]
    )
    item = make_row(
        period,
        declaration,
        num_item=rng.choice([None, 1, 2, 3]),
        fecha=record_period,
        **fields,
    )
    cols_to_vary = (
        ["arancel_concepto", "arancel_monto", rng.choice(list(COLUMN_VALUES))]
        for _ in range(rng.randrange(3))
    )
    extra_rows = [
        item | {name: rng.choice(COLUMN_VALUES[name]) for name in names}
        for names in cols_to_vary
    ]
    return [item] * rng.choice([1, 1, 2]) + extra_rows


def _generate_report_lines(rng: random.Random) -> list[tuple]:
    def generate_records(period: str) -> list[str]:
        return [
            make_report_line(**tax_row)
            for _ in range(40)
            for tax_row in _generate_item_rows(rng, period)
        ]

    edge_case_lines = [
        *(
            make_report_line(
                "202603", num_item=text, fob_unitario_usd=text, arancel_monto=text
            )
            for text in NUMERIC_STRINGS
        ),
        make_report_line("202603", "", adu=""),
        make_report_line("202603", nombre_importador="D'ORO"),
        make_report_line("202603", fecha="2026-3"),
        make_report_line("202603", fecha="2026033"),
        "001'SHORT'1'202603",
        "001'SHORT'1",
        *HEADER,
        "",
        "   ",
        "1234567890123456789 rows selected.",
        " 5 rows selected. ",
        "2 rows selected.",
    ]
    complete_report = generate_records("202602")
    complete_report.append(f"{len(complete_report)} rows selected.")
    return [
        *make_file_lines(
            "b/impo_202603.lst",
            utc_datetime(2026, 5, 1, 0, 0),
            [*generate_records("202603"), *edge_case_lines],
        ),
        *make_file_lines(
            "a/impo_202603.lst",
            utc_datetime(2026, 5, 1, 0, 0),
            generate_records("202603"),
            header=[make_report_line("202603")] * 2,
        ),
        *make_file_lines(
            "_año 1%/x/impo_202602.lst",
            utc_datetime(2026, 4, 30, 23, 59),
            complete_report,
        ),
        *make_file_lines(
            "b/impo_202602.lst",
            utc_datetime(2026, 5, 2),
            [make_report_line("202602", "")],
        ),
        *make_file_lines(
            "202001.lst/impo_201809.lst",
            utc_datetime(2026, 5, 3),
            generate_records("201809"),
        ),
        *make_file_lines(
            "a/impo_202604.lst", utc_datetime(2026, 5, 4), ["", "0 rows selected."]
        ),
        *make_file_lines(
            "a/impo_202601.lst", utc_datetime(2026, 5, 4), [], header=HEADER[:1]
        ),
    ]
