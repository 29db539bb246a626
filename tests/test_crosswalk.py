"""Account crosswalk against a brute-force union-find, on the landed
tables and on a hand-made chain."""

import re

from builders import T0, header_rows, price_rows, sheet_row, tables, INDEX_2022
from fiscalflow.operators.cells import account_year_cells
from fiscalflow.plans.crosswalk import account_line_crosswalk
from fiscalflow.sources.tables import load_budget_tables


def _norm(name):
    return None if name is None else re.sub(r"\s+", " ", name).strip().lower()


def brute_force(cells):
    nodes = {(r["agency_code"], r["bureau_code"], r["account_code"]) for r in cells}
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for r in cells:
        name = _norm(r["account_name"])
        if not name:
            continue
        key = (r["base_year"], r["agency_code"], name)
        node = (r["agency_code"], r["bureau_code"], r["account_code"])
        if key in first:
            a, b = find(first[key]), find(node)
            if a != b:
                parent[a] = b
        else:
            first[key] = node

    def sort_key(n):
        return tuple((0, "") if v is None else (1, v) for v in n)

    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    out = {}
    for group in members.values():
        smallest = min(group, key=sort_key)
        gid = "/".join("" if v is None else v for v in smallest)
        for n in group:
            out[n] = (gid, len(group))
    return out


def _check(t):
    cells = account_year_cells(t.account_sheets, t.load_batches, t.sheet_headers).collect()
    want = brute_force(cells)
    got = {(r["agency_code"], r["bureau_code"], r["account_code"]): (r["group_id"], r["members"])
           for r in account_line_crosswalk(t).collect()}
    assert got == want


def test_crosswalk_on_landed_tables(spark, small):
    _check(load_budget_tables(spark, small))


def test_crosswalk_links_a_chain_across_releases(spark):
    # Made-up accounts: A~B share a name in 2021, B~C in 2022, D has a null
    # bureau and no name, E differs only in case and spacing from C.
    years = [2021]
    f1, f2 = "BUDGET-2021-DB-2.xlsx", "BUDGET-2022-DB-2.xlsx"
    headers = header_rows(f1, years) + header_rows(f2, years)
    rows1 = [sheet_row("007", "B", "A", "Old Fund", "51", "M", years, {2021: "1"}),
             sheet_row("007", "B", "B", "old  fund ", "51", "M", years, {2021: "1"})]
    rows2 = [sheet_row("007", "B", "B", "New Fund", "51", "M", years, {2021: "1"}),
             sheet_row("007", "B", "C", "New Fund", "51", "M", years, {2021: "1"}),
             sheet_row("007", "B", "E", " NEW   fund", "51", "M", years, {2021: "1"}),
             sheet_row("007", "B", "D", None, "51", "M", years, {2021: "1"})]
    rows2[3][2] = None
    sheets = [(1, i + 1, r) for i, r in enumerate(rows1)] + [(2, i + 1, r) for i, r in enumerate(rows2)]
    t = tables(spark, [(1, f1, 0, T0), (2, f2, 0, T0)], headers, sheets, price_rows("2022_tbl.10.1.xlsx", INDEX_2022))
    got = {r["account_code"]: (r["group_id"], r["members"]) for r in account_line_crosswalk(t).collect()}
    assert got == {"A": ("007/01/A", 4), "B": ("007/01/A", 4), "C": ("007/01/A", 4), "E": ("007/01/A", 4),
                   "D": ("007//D", 1)}
    _check(t)
