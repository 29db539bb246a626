"""Scalar parsing rules on hand-made cells, including odd ones."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fiscalflow.functions import text as X
from fiscalflow.sources.text_csv import clean_column_names


def _apply(spark, fn, values, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_amount_cases(spark):
    cells = ["1,234", "-1,234", "$1,234.50", "(500)", "12 est.", ".5", "1e3", "1.5e3", "", "..........", "-", None,
             " 842", "n/a", "—", "-12,345", "$2,400", "(1,250)"]
    expected = [1234, -1234, 1234.5, 500, 12, 0.5, 1000, 1500, None, None, None, None,
                842, None, None, -12345, 2400, 1250]
    assert _apply(spark, X.parse_amount, cells) == expected


def test_amount_in_dollars_defaults_to_zero(spark):
    assert _apply(spark, X.parse_amount_dollars, ["-12,345", "n/a", None, "12 est."]) == [-12345000.0, 0.0, 0.0, 12000.0]


def test_parse_year_label(spark):
    labels = ["1940", "2021 estimate", "Fiscal Year", "2021*", "TQ", None, "2024 estimate", "(2012=1.00)", "2009*"]
    assert _apply(spark, X.parse_year_label, labels) == [1940, 2021, None, None, None, None, 2024, None, None]


def test_to_number_is_strict(spark):
    assert _apply(spark, X.to_number, ["98.2", "1,234", "n.a.", " 1.0000 ", "1e-3", None, "-0.5", "1d"]) == [
        98.2, None, None, 1.0, 0.001, None, -0.5, None]


def test_pad_code(spark):
    assert _apply(spark, X.pad_code, ["51", "1234", None, "7", "050", ""]) == ["051", "1234", None, "007", "050", "000"]


def test_clean_names(spark):
    headers = ["Function.Code", "On- or Off- Budget", "On- or Off-Budget", "1976", "TQ", "Grant / Non-grant Split",
               "Agency code", "BEA Category", "  Account  Name "]
    got = _apply(spark, X.clean_name_base, headers)
    assert got == ["function_code", "on_or_off_budget", "on_or_off_budget", "x1976", "tq", "grant_non_grant_split",
                   "agency_code", "bea_category", "account_name"]
    assert clean_column_names(["A b", "a-b", "A B"]) == ["a_b", "a_b_2", "a_b_3"]


def test_release_tags(spark):
    names = ["BUDGET-2021-DB-1.xls", "BUDGET-2022-DB-2.csv", "budget-2022-DB-2.csv", "BUDGET-2022-DB-3.xls",
             "BUDGET-2022-DB-2", "2022_tbl.10.1.xlsx"]
    assert _apply(spark, X.release_year, names) == [2021, 2022, None, None, None, None]
    assert _apply(spark, X.release_budget_type, names) == ["budget.authority", "outlays", None, None, None, None]
    assert _apply(spark, X.price_table_release, names) == [None, None, None, None, None, 2022]


def _first_number(s):
    if s is None:
        return None
    m = re.search(X.AMOUNT_NUMBER_PATTERN, s)
    return float(m.group(0).replace(",", "")) if m else None


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789,.-eE$() na/—\t", max_size=12)), min_size=1, max_size=40))
def test_parse_amount_matches_python_regex(spark, cells):
    got = _apply(spark, X.parse_amount, cells)
    want = [_first_number(c) for c in cells]
    assert got == want
