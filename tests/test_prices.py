"""Real GDP against published values, and the anchor checks."""

import pytest

from builders import tables
from fiscalflow.operators import prices as P

# Published GDP outputs for the 2022 release (index base 2012): fiscal year,
# GDP text and index text as printed in the price table, then GDP in dollars,
# the index rebased to 2022, GDP in 2012 dollars and in 2022 dollars.
GOLDEN = [
    (1940, "98.2", "0.0771", 98200000000, 0.06538885590704775, 1273670557717.2502, 1501784954604.4097),
    (1948, "261.9", "0.1269", 261899999999.99997, 0.10762445933338988, 2063829787234.042, 2433461702127.659),
    (1960, "534.325", "0.1661", 534325000000.00006, 0.14087015520312102, 3216887417218.5435, 3793031953642.385),
    (2012, "16056.45", "1", 16056450000000, 0.8481044864727334, 16056450000000, 18932160195000),
    (2013, "16603.775", "1.0184", 16603775000000.002, 0.8637096090238316, 16303785349567.951, 19223793305675.574),
    (2022, "23499.7", "1.1791", 23499700000000, 1, 19930201000763.293, 23499700000000),
    (2026, "27533.225", "1.2755", 27533225000000, 1.0817572724959716, 21586221089768.72, 25452313286946.293),
]

FILE = "2022_tbl.10.1.xlsx"


def _prices(rows):
    out = [(FILE, 1, ["Table 10.1"]), (FILE, 2, None or ["Fiscal Year", "GDP", "Index"]), (FILE, 3, [None, None, "(2012=1.00)"])]
    for i, r in enumerate(rows, start=4):
        out.append((FILE, i, r))
    return out


def test_real_gdp_matches_published_values(spark):
    rows = [[str(fy) if fy < 2022 else f"{fy} estimate", g, ix] for fy, g, ix, *_ in GOLDEN] + [["TQ", "1", "1"]]
    t = tables(spark, [], [], [], _prices(rows))
    got = {r["fy"]: r for r in P.real_gdp(P.deflator_history(t.price_sheets, t.index_base_map)).collect()}
    assert sorted(got) == [g[0] for g in GOLDEN]
    for fy, _, ix, gdp, idx22, d12, d22 in GOLDEN:
        r = got[fy]
        assert r["amount_gdp"] == gdp
        assert r["deflator_index_gdp_2012"] == float(ix)
        assert r["deflator_index_gdp_2022"] == idx22
        assert r["amount_deflated_gdp_2012"] == d12
        assert r["amount_deflated_gdp_2022"] == d22


def test_dirty_cells_stay_as_null(spark):
    rows = [["2021", "1,234.5", "0.9"], ["2022", "n.a.", "1.0"], ["2023", "10", "n.a."], ["2024", None, "1.1"],
            ["2009*", "10", "1"], ["Note", None, None]]
    t = tables(spark, [], [], [], _prices(rows))
    d = {r["fy"]: r for r in P.deflator_history(t.price_sheets, t.index_base_map).collect()}
    assert sorted(d) == [2021, 2022, 2023]
    assert d[2021]["amount_gdp"] is None and d[2022]["amount_gdp"] is None and d[2023]["index"] is None
    rejects = {r["sheet_row"]: r["reason"] for r in P.price_sheet_rejects(t.price_sheets, t.index_base_map).collect()}
    assert rejects == {1: "no_index", 2: "bad_year", 3: "no_label", 7: "no_gdp", 8: "bad_year", 9: "no_index"}


@pytest.mark.parametrize("years", [[2021, 2023], [2021, 2022, 2022]])
def test_missing_or_repeated_anchor_fails(spark, years):
    rows = [[str(y), "10", "1.0"] for y in years]
    t = tables(spark, [], [], [], _prices(rows))
    d = P.deflator_history(t.price_sheets, t.index_base_map)
    with pytest.raises(ValueError):
        P.check_anchor(d, 2022)
    with pytest.raises(Exception):
        P.real_gdp(d).collect()


def test_rebased_index_is_one_in_own_year(spark, small):
    from fiscalflow.sources.tables import load_budget_tables

    t = load_budget_tables(spark, small)
    rows = P.rebased_index_by_release(P.deflator_history(t.price_sheets, t.index_base_map)).collect()
    own = [r for r in rows if r["fy"] == r["table_base_year"] and r["index_rebased"] is not None]
    assert own and all(r["index_rebased"] == 1.0 for r in own)
