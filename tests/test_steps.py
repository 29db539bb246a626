"""Single-step jobs over the landed tables against brute-force versions
computed in Python from the same rows."""

import re

from builders import T0, header_rows, sheet_row, tables
from fiscalflow import jobs, steps
from fiscalflow.functions.text import AMOUNT_NUMBER_PATTERN


def test_unpivot_keeps_every_year_cell(spark, small):
    wide = steps.drop_columns(spark, small).collect()
    want = sum(len(r["year_cells"]) for r in wide)
    assert steps.unpivot_years(spark, small).count() == want


def test_parse_amount_on_every_landed_cell(spark, small):
    def first_number(s):
        if s is None:
            return None
        m = re.search(AMOUNT_NUMBER_PATTERN, s)
        return float(m.group(0).replace(",", "")) if m else None

    rows = steps.parse_amount(spark, small).collect()
    assert rows and all(r["number"] == first_number(r["cell"]) for r in rows)
    filled = steps.fill_missing_amounts(spark, small).collect()
    assert all(r["amount"] == (first_number(r["cell"]) or 0.0) * 1000 for r in filled)


def test_any_row_matches_per_type(spark, small):
    got = {r["budget_type"]: r["any_discretionary"] for r in steps.any_row_matches(spark, small).collect()}
    wide = steps.stack_releases(spark, small).collect()
    want = {}
    for r in wide:
        want[r["budget_type"]] = want.get(r["budget_type"], False) or r["bea_category"] == "Discretionary"
    assert got == want


def test_price_row_filters_nest(spark, small):
    first = steps.drop_non_data_rows(spark, small)
    second = steps.drop_incomplete_rows(spark, small)
    assert 0 < second.count() <= first.count()
    assert all(r["fy"] is not None and r["index_base_year"] is not None for r in second.collect())


def test_anchor_matches_target_row(spark, small):
    anchor = steps.anchor_index(spark, small).collect()
    rebased = {r["fy"]: r for r in steps.rebase_index(spark, small).collect()}
    assert len(anchor) == 1
    assert rebased[2022]["deflator_index_gdp_2012"] == anchor[0]["anchor_index"]
    assert rebased[2022]["deflator_index_gdp_2022"] == 1.0


def test_padded_codes(spark, small):
    for r in steps.pad_code(spark, small).collect():
        code, padded = r["subfunction_code"], r["padded"]
        assert (code is None and padded is None) or (padded.endswith(code) and len(padded) == max(3, len(code)))


def test_unknown_descriptors_follow_the_known_ones(spark, monkeypatch):
    years = [2021, 2022]
    name = "BUDGET-2022-DB-2.xlsx"
    headers = header_rows(name, years)
    headers.append((name, len(headers) + 1, "Program Line"))
    row = sheet_row("007", "Bureau", "A", "Acct", "51", "Mandatory", years, {2021: "5"}) + ["P-1"]
    landed = tables(spark, [(1, name, 0, T0)], headers, [(1, 1, row)], [])
    monkeypatch.setattr(steps, "load_budget_tables", lambda *_: landed)
    found = steps.order_columns(spark, "").first()
    assert found["account_code"] == "A" and found["others"] == {"program_line": "P-1"}


def test_units_by_hand(spark, monkeypatch):
    name = "BUDGET-2022-DB-2.xlsx"
    row = sheet_row("007", "Bureau", "A", "Acct", "51", "Mandatory", [2021], {2021: "1,250"})
    prices = [("2022_tbl.10.1.xlsx", 1, ["2021", "22.5", "1.1"])]
    landed = tables(spark, [(1, name, 0, T0)], header_rows(name, [2021]), [(1, 1, row)], prices)
    monkeypatch.setattr(steps, "load_budget_tables", lambda *_: landed)
    assert {tuple(r) for r in steps.scale_units(spark, "").collect()} == {("account", 2021, "1,250", 1250000.0), ("gdp", 2021, "22.5", 22.5e9)}
    assert {tuple(r) for r in steps.pad_code_columns(spark, "").where("subfunction_code = '51'").collect()} == {("50", "51", "050", "051")}


def test_selections_agree_with_the_datasets(spark, small):
    assert steps.select_release(spark, small).where("selected").count() == jobs.current_accounts(spark, small).count()
    assert steps.filter_defense_horizon(spark, small).where("selected").count() == jobs.defense_compilation(spark, small).count()
