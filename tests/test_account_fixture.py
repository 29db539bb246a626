"""The account history on a seven-row edge fixture with hand-computed
expectations: padding, junk cells, zero and negative amounts, join misses
and both scopes of the security label."""

import pytest

from builders import INDEX_2022, T0, header_rows, price_rows, sheet_row, tables
from fiscalflow.plans import history as H

Y21 = [2018, 2019, 2020, 2021]
Y22 = [2019, 2020, 2021, 2022, 2023, 2024]
NNSA = "National Nuclear Security Administration"
ICMA = "Intelligence Community Management Account"
F21, F22 = "BUDGET-2021-DB-2.xlsx", "BUDGET-2022-DB-2.xlsx"


def _rows(with_discretionary=True):
    r21 = [sheet_row("007", "Bureau", "A", "Acct", "51", "Discretionary", Y21, {2018: "50", 2019: "60", 2020: "1,000", 2021: "70"})]
    r22 = [
        sheet_row("007", "Bureau", "A", "Acct", "51", "Discretionary", Y22, {2019: "50", 2020: "0", 2022: "1,200", 2023: "80"}),
        sheet_row("029", "Bureau", "B", "Acct", "551", "Mandatory", Y22, {2021: "-25"}),
        sheet_row("019", NNSA, "C", "Acct", "053", "Mandatory", Y22, {2020: "10", 2022: ".........."}),
        sheet_row("184", "Bureau", "D", "Acct", "151", "Discretionary", Y22, {2024: "5"}),
        sheet_row("7", "Bureau", "E", "Acct", "52", "Discretionary", Y22, {2022: "3"}),
        sheet_row("467", "Bureau", "F", ICMA, "54", None, Y22, {2022: "4"}),
    ]
    if not with_discretionary:
        r21, r22 = [], [r22[1], r22[2]]
    sheets = [(1, i + 1, r) for i, r in enumerate(r21)] + [(2, i + 1, r) for i, r in enumerate(r22)]
    return sheets


def _tables(spark, with_discretionary=True):
    landings = [(1, F21, 0, T0), (2, F22, 0, T0)]
    headers = header_rows(F21, Y21) + header_rows(F22, Y22)
    prices = price_rows("2022_tbl.10.1.xlsx", INDEX_2022)
    return tables(spark, landings, headers, _rows(with_discretionary), prices)


# (release, account, fy, function, status, defense, C4 table, C4 row, C5, amount, 2022 dollars)
EXPECTED = [
    (2021, "A", 2018, "050", "actual", "yes", "Y", "Y", "Y", 50000, 53469.073099945585),
    (2021, "A", 2019, "050", "actual", "yes", "Y", "Y", "Y", 60000, 62918.890074706505),
    (2021, "A", 2020, "050", "enacted", "yes", "Y", "Y", "Y", 1000000, 1035660.9574000877),
    (2021, "A", 2021, "050", "PBR", "yes", "Y", "Y", "Y", 70000, 71287.78718258766),
    (2022, "A", 2019, "050", "actual", "yes", "Y", "Y", "Y", 50000, 52432.408395588755),
    (2022, "A", 2022, "050", "PBR", "yes", "Y", "Y", "Y", 1200000, 1200000),
    (2022, "A", 2023, "050", "FYDP", "yes", "Y", "Y", "Y", 80000, 78482.40286213496),
    (2022, "B", 2021, "550", "enacted", "no", "Y", "N", "N", -25000, -25459.92399378131),
    (2022, "C", 2020, "050", "actual", "yes", "Y", "N", "N", 10000, 10356.609574000877),
    (2022, "D", 2024, "150", "FYDP", "no", "Y", "Y", "N", 5000, None),
    (2022, "E", 2022, None, "PBR", "no", "N", "N", "N", 3000, 3000),
    (2022, "F", 2022, "050", "PBR", "yes", "Y", "N", "N", 4000, 4000),
]


def _yn(label):
    return "Y" if label in ("BCA.security", "BCA.defense") else "N"


def _key(r):
    return (r["base_year"], r["account_code"], r["fy"])


@pytest.fixture(scope="module")
def fixture_tables(spark):
    return _tables(spark)


def test_history_rows_and_labels(fixture_tables):
    table = {_key(r): r for r in H.account_history(fixture_tables).collect()}
    row_scope = {_key(r): r for r in H.account_history(fixture_tables, scope=H.ROW_SCOPE).collect()}
    assert len(table) == len(EXPECTED)
    for rel, acct, fy, fn, status, defense, c4t, c4r, c5, amount, real in EXPECTED:
        r = table[(rel, acct, fy)]
        assert r["function_code"] == fn
        assert r["enacted_category"] == status
        assert r["national_defense"] == defense
        assert _yn(r["bca_original_category"]) == c4t
        assert _yn(row_scope[(rel, acct, fy)]["bca_original_category"]) == c4r
        assert _yn(r["bca_revised_category"]) == c5
        assert r["amount"] == amount
        if real is None:
            assert r["amount_deflated_gdp_2022"] is None
        else:
            assert r["amount_deflated_gdp_2022"] == pytest.approx(real, rel=1e-12)


def test_current_and_defense_outputs(fixture_tables):
    history = H.account_history(fixture_tables)
    assert H.current_accounts(history).count() == 8
    assert H.defense_compilation(history).count() == 7


def test_table_scope_without_discretionary_rows(spark):
    rows = H.account_history(_tables(spark, with_discretionary=False)).collect()
    assert {r["account_code"] for r in rows} == {"B", "C"}
    assert {r["bca_original_category"] for r in rows} == {"BCA.non.security"}


def test_columns_follow_the_published_order(fixture_tables):
    cols = H.account_history(fixture_tables).columns
    assert cols[:4] == ["budget_type", "base_year", "function_code", "function_title"]
    assert cols[-4:] == ["deflator_index_gdp_2012", "deflator_index_gdp_2022", "amount_deflated_gdp_2012",
                         "amount_deflated_gdp_2022"]
