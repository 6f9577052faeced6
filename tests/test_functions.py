"""Test column functions on hand-picked values. All names and URLs are synthetic."""

from datetime import date
from urllib.parse import urljoin

import pytest
from pyspark.sql.functions import array, col, explode, lit

from quayside.functions import codes, names, numbers, periods, text
from quayside.functions.links import resolve_link


def assert_column_results(spark, column_fn, cases: dict) -> None:
    input_df = spark.range(1).select(explode(array(*map(lit, cases))).alias("value"))
    assert dict(input_df.select("value", column_fn(col("value"))).collect()) == cases


def test_read_decimal_accepts_only_finite_decimal_numbers(spark):
    valid_cases = {
        " 12.50": 12.5,
        ".50": 0.5,
        "5.": 5.0,
        "-3.10 ": -3.1,
        "+1.25E+04": 12500.0,
    }
    invalid_inputs = [
        "",
        "  ",
        "#####",
        "12,50",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x10",
        "\t1",
        "1\n",
        "1 2",
        "١",
        None,
    ]
    assert_column_results(
        spark, numbers.read_decimal, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parses_item_numbers_as_integers(spark):
    assert_column_results(
        spark,
        numbers.read_rounded_integer,
        {"3.0": 3, "2.5": 3, "-2.5": -3, "1e2": 100, "2147483647.5": None},
    )
    assert_column_results(
        spark,
        numbers.read_integer,
        {" 7 ": 7, "+7": 7, "-2147483648": -(2**31), "2147483648": None, "3.0": None},
    )


def test_whole_dollars_rounds_half_up_to_cents_then_dollars(spark):
    assert_column_results(
        spark,
        numbers.whole_dollars,
        {2.4999999999: 3.0, 2.494: 2.0, -2.5: -3.0, None: None},
    )


def test_percent_change_is_null_for_zero_or_null_base(spark):
    assert_column_results(
        spark,
        lambda base: numbers.percent_change(lit(3.0), base),
        {2.0: 50.0, 0.0: None, None: None},
    )


def test_month_start_is_null_for_invalid_periods(spark):
    invalid_periods = ["202513", "202500", "000001", "2025011", "202501\n", "", None]
    assert_column_results(
        spark,
        periods.month_start,
        {"202512": date(2025, 12, 1)} | dict.fromkeys(invalid_periods),
    )


def test_month_index_round_trip(spark):
    def get_next_month(period):
        return periods.date_to_period(
            periods.month_index_to_date(periods.month_index(period) + 1)
        )

    assert_column_results(
        spark, get_next_month, {"202511": "202512", "202512": "202601"}
    )


def test_month_labels(spark):
    assert_column_results(
        spark, periods.month_text, {date(2025, 9, 1): "septiembre de 2025"}
    )
    assert_column_results(
        spark, periods.short_month_text, {date(2026, 1, 1): "ene 2026"}
    )


@pytest.mark.parametrize(
    "period", ["202513", "20251", "2025-01", "٢٠٢٥٠١", "202501\n", ""]
)
def test_validate_period_rejects_invalid_input(period):
    with pytest.raises(ValueError, match="YYYYMM"):
        periods.validate_period(period)


def test_previous_period_range_has_equal_length():
    assert periods.get_previous_period_range("202501", "202512") == ("202401", "202412")
    assert periods.get_previous_period_range("202502", "202504") == ("202411", "202501")
    assert periods.get_previous_period_range("202501", "202501") == ("202412", "202412")


def test_parses_tariff_and_declaration_codes(spark):
    assert_column_results(
        spark,
        codes.ncm6,
        {"8504.40.10": "850440", "85044010": "850440", "85": "85", None: None},
    )
    assert_column_results(
        spark,
        codes.is_electricity,
        {"2716.00.00": True, "2710.12.00": False, " 2716": False, None: False},
    )
    assert_column_results(
        spark, codes.regime_type, {"24001IC04000123X": "IC04", "24": ""}
    )


def test_enye_is_restored_only_between_ascii_letters(spark):
    cases = {
        "COMPA?IA": "COMPAÑIA",
        "a?b?c": "aÑbÑc",
        "?A?": "?A?",
        "A??B": "A??B",
        "É?A": "É?A",
        None: None,
    }
    assert_column_results(spark, names.repair_enye, cases)


def test_is_company_detects_company_names(spark):
    companies = [
        "NORTE S.A.",
        " norte s. r. l. ",
        "SA NORTE",
        "FUNDACION SUR",
        "SUR INC.",
        "PEREZ SAÑUDO",
        "ÑCORP",
    ]
    non_companies = ["SOSA ANA", "S.A. NORTE", "SCORPIO", "INCA", "NORTE S.A.\n", ""]
    assert_column_results(
        spark,
        names.is_company,
        dict.fromkeys(companies, True)
        | dict.fromkeys(non_companies, False)
        | {None: None},
    )


def test_match_form_normalizes_names(spark):
    assert_column_results(
        spark, names.match_form, {" Compa?ia  Río-2 s.a. ": "COMPAÑIARÍO2SA", "...": ""}
    )


def test_search_treats_only_percent_and_underscore_as_wildcards(spark):
    assert_column_results(
        spark,
        lambda name: text.contains_pattern(name, "pa_i%a"),
        {"Compañia": True, "PA?IXA": True, "PAIA": False},
    )
    assert_column_results(
        spark,
        lambda name: text.contains_pattern(name, "d'o.\\"),
        {"D'O.\\ SA": True, "D'OX\\": False},
    )
    assert_column_results(
        spark,
        lambda code: text.starts_with_pattern(code, "85_4"),
        {"8504.40": True, " 8504": False},
    )


def test_title_case_and_thousands_formatting(spark):
    assert_column_results(
        spark,
        text.title_case,
        {"INDET.(PEÑON)": "Indet.(Peñon)", "o'río 2a": "O'Río 2A", "": "", None: None},
    )
    assert_column_results(
        spark, text.dotted_thousands, {1234567.4: "1.234.567", 12.0: "12"}
    )


def test_resolve_link_matches_urljoin(spark):
    base_url = "https://aduana.example"
    prefixes = [
        "",
        "/",
        "a/b/",
        "./a/",
        "../../a/",
        "/a/b/../c/./",
        "//b.example/",
        "ftp://b.example/",
        "?../",
        "a/..#",
    ]
    links = [f"{prefix}download.aspx?filename=202501.zip" for prefix in prefixes]
    assert_column_results(
        spark,
        lambda link: resolve_link(link, base_url),
        {link: urljoin(base_url, link) for link in links},
    )
