"""Test column expressions against explicit cases and Python reference implementations."""

import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext
from fractions import Fraction

import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayside.functions import codes, directions, display, measures, periods, text
from quayside.plans.monthly_fact import harmonize_rows, with_period
from tests.support.rows import ALIASES, amount, make_df, make_extract_record

few_large_examples = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def evaluate_expression(spark, expression, inputs, schema="a string") -> list:
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def assert_expression_results(
    spark, expression, cases: dict, schema="a string"
) -> None:
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, cases, schema))) == cases
    )


def test_whitespace_matches_unicode_property(spark):
    all_chars = "".join(map(chr, range(1, 0xD800)))
    assert "".join(regex.findall(r"\p{White_Space}", all_chars)) == text.WHITE_SPACE
    assert_expression_results(
        spark,
        F.regexp_replace("a", f"[^{text.SPACE}]", ""),
        {all_chars: text.WHITE_SPACE},
    )
    assert_expression_results(
        spark,
        text.strip("a"),
        {f"{text.WHITE_SPACE}a b{text.WHITE_SPACE}": "a b", None: None},
    )


def test_code_normalization_strips_separators_without_padding(spark):
    cases = {
        "8507.60.00.00-5": "850760",
        "8507 60": "850760",
        "0101": "0101",
        "-": "",
        None: None,
    }
    assert_expression_results(
        spark, codes.hs_subheading(codes.normalize_tariff_code("a")), cases
    )
    assert_expression_results(
        spark, codes.format_hs6("a"), {"010121": "0101.21", "8507": "8507"}
    )


def test_parses_direction_from_file_name(spark):
    cases = {
        "export_import.csv": "I",
        "e_2024.csv": "E",
        "出口.csv": "E",
        "AIB.csv": "?",
        "xI_": "?",
    }
    assert_expression_results(spark, directions.direction_from_file_name("a"), cases)


def test_direction_parsing_matches_uppercased_file_name(spark):
    letters = [c for c in map(chr, range(0xFB10)) if {*c.upper()} & {*"IMPORTEX"}]
    templates = "{}_ a_{}_ {}mport i{}port impor{} {}xport e{}port ex{}ort exp{}rt expo{}t expor{}"
    cases = dict.fromkeys(
        (template.format(c) for template in templates.split() for c in letters), "?"
    )
    for direction, keyword in (("E", "EXPORT"), ("I", "IMPORT")):
        cases |= {
            n: direction
            for n in cases
            if keyword in n.upper() or f"_{direction}_" in f"_{n}".upper()
        }
    assert_expression_results(spark, directions.direction_from_file_name("a"), cases)


def test_parses_year_and_period_from_workbook_name(spark):
    parsers = (periods.file_year, periods.file_months, periods.file_period_label)
    cases = {
        "03 month_2026_x.xlsx": (2026, 3, "03 month"),
        "12  MONTHS_20245.xlsx": (2024, 12, "12  MONTH"),
        "goods 6 month_2021.xlsx": (2021, 12, "?"),
        "notes.xlsx": (None, 12, "?"),
    }
    assert_expression_results(
        spark, F.struct(*(parser("a") for parser in parsers)), cases
    )


def test_period_is_parsed_from_highest_priority_column_present(spark):
    cases = [
        ({"日期": "109年1月"}, date(2020, 1, 1)),
        ({"日期": "至２０２０年１２月"}, date(2020, 12, 1)),
        ({"日期": "2020-03-15"}, date(2020, 3, 1)),
        ({"日期": "2020-3"}, None),
        ({"日期": "1090101"}, None),
        ({"日期": "2020年13月01"}, None),
        ({"日期": None, "年月": "202001"}, None),
        ({"年月": "20203", "年份": "1999", "月份": "1"}, date(2020, 3, 1)),
        ({"年份": " 2020", "月份": "04"}, date(2020, 4, 1)),
        ({"年份": "109", "月份": "4"}, None),
        ({"年份": "109年", "月份": "4"}, None),
        ({"年份": "2020"}, None),
    ]
    extract_df = make_df(
        spark,
        "extract_rows",
        [make_extract_record("a", n, case[0]) for n, case in enumerate(cases)],
    )
    parsed_df = with_period(
        harmonize_rows(extract_df, make_df(spark, "header_aliases", ALIASES))
    )
    assert [row.trade_date for row in parsed_df.orderBy("row_idx").collect()] == [
        c[1] for c in cases
    ]


def test_amount_parsers_handle_separators_and_invalid_values(spark):
    parsers = (
        measures.monthly_amount,
        measures.all_partner_amount,
        measures.single_partner_amount,
    )
    cases = {
        "1,234": (1234, 1234, 1234),
        "1 234": (0, 1234, 1234),
        "1,5": (15, 15, 15),
        "-": (0, 0, None),
        "1\N{NO-BREAK SPACE}5": (0, 0, None),
        "99999999999999999.9995": (0, 0, None),
        "1E+2147483647": (0, 0, None),
        "1E-999999999": (0, 0, 0),
        "0E+50": (0, 0, 0),
    }
    assert_expression_results(
        spark, F.struct(*(parser("a") for parser in parsers)), cases
    )


def parse_amount(cell: str) -> Decimal | None:
    cell = re.sub("[, ]", "", cell).strip()
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", cell):
        return None
    with localcontext(prec=60, Emax=10**12):
        if abs(Decimal(cell)) >= 10**17:
            return None
        return Decimal(cell).quantize(Decimal("0.001"), ROUND_HALF_UP)


@few_large_examples
@given(st.randoms(use_true_random=True))
def test_amount_parsing_matches_python_decimal(spark, rng):
    cells = [
        "".join(rng.choices("0001559..,-+eE \tx５", k=rng.randrange(9)))
        for _ in range(3000)
    ]
    assert_expression_results(
        spark,
        measures.single_partner_amount("a"),
        {cell: parse_amount(cell) for cell in cells},
    )


@few_large_examples
@given(st.lists(st.floats(-1e12, 1e12), max_size=200))
def test_number_formatting_matches_python(spark, numbers):
    numbers = numbers + [n / 200 for n in range(-300, 300)]
    assert evaluate_expression(
        spark, display.format_with_commas("a", 1), numbers, "a double"
    ) == [f"{number:,.1f}" for number in numbers]
    assert evaluate_expression(
        spark, display.format_decimal("a", 2), numbers, "a double"
    ) == [f"{number:.2f}" for number in numbers]


def test_changes_are_signed_and_thousands_are_truncated(spark):
    formatted = F.struct(display.format_change("a"), display.format_thousands("a"))
    cases = {
        amount(1234567.9): ("+1,234.6M USD", "1,234,567K"),
        amount(0): ("+0.0M USD", "0K"),
        amount(-0.9): ("-0.0M USD", "0K"),
        amount(-299.9): ("-0.3M USD", "-299K"),
    }
    assert_expression_results(spark, formatted, cases, "a decimal(30,3)")


def test_risk_band_matches_displayed_share_at_thresholds(spark):
    share = measures.percent("a", "b")
    expected_labels = {
        3994: "39.9% low",
        3995: "40.0% medium",
        6994: "69.9% medium",
        6995: "70.0% high",
    }
    cases = {
        (Decimal(basis_points * scale) / 1000, Decimal(10 * scale)): label
        for basis_points, label in expected_labels.items()
        for scale in range(1, 200)
    }
    label_expr = F.concat_ws(
        " ", display.format_percent(share), measures.risk_band(share)
    )
    assert_expression_results(
        spark, label_expr, cases, "a decimal(30,3), b decimal(30,3)"
    )


def test_usd_per_ton_rounds_half_even_without_double_rounding(spark):
    pairs = [
        (amount(v / 1000), amount(w)) for v in range(-9, 10) for w in (-2, 0, 0.4, 2, 3)
    ]
    pairs.append((amount(149999.999), amount(10**8)))
    cases = {
        (v, w): round(Fraction(v) * 1000 / Fraction(w)) if w else None for v, w in pairs
    }
    assert_expression_results(
        spark,
        measures.rounded_usd_per_ton("a", "b"),
        cases,
        "a decimal(30,3), b decimal(30,3)",
    )
