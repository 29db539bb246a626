"""Projections across releases against plain versions in Python. All accounts
and amounts that are not read from the tables are made up for the tests."""

import datetime as dt
from collections import defaultdict
from statistics import median

import pytest

from builders import T0
from fiscalflow import jobs
from fiscalflow.operators.landings import landing_delay
from fiscalflow.operators.prices import deflator_history
from fiscalflow.plans import projections as J
from fiscalflow.plans.comparisons import recoded_account_lines
from fiscalflow.plans.reports import LINE_KEY
from fiscalflow.sources.tables import load_budget_tables

REAL = "amount_deflated_gdp_2022"


@pytest.fixture(scope="module")
def history(spark, small):
    return jobs.account_history(spark, small).select(*LINE_KEY, "function_code", "base_year", "fy", "amount", REAL).cache()


def line_of(row, prefix=""):
    return tuple(row[prefix + c] for c in LINE_KEY)


def nulls_first(line):
    return [(c is not None, c or "") for c in line]


def made_up(spark, rows):
    """History rows of ``(account, release, year, amount)``; bureaus are null."""
    history = spark.createDataFrame(rows, "account_code string, base_year int, fy int, amount double")
    other = {c: "CAST(NULL AS string)" if c == "bureau_code" else "'x'" for c in LINE_KEY if c != "account_code"}
    return history.selectExpr("*", "'050' AS function_code", f"amount / 2 AS {REAL}", *[f"{v} AS {c}" for c, v in other.items()])


def test_panel_against_plain_version(history):
    rows = history.collect()
    root = {line_of(r): line_of(r) for r in rows}

    def find(line):
        while root[line] != line:
            line = root[line]
        return line

    for r in recoded_account_lines(history).collect():
        root[find(line_of(r, "old_"))] = find(line_of(r, "new_"))
    accounts = defaultdict(list)
    for r in rows:
        accounts[find(line_of(r))].append(r)
    want = {}
    for members in accounts.values():
        newest = max(r["base_year"] for r in members)
        name = min({line_of(r) for r in members if r["base_year"] == newest}, key=nulls_first)
        for r in members:
            if r["base_year"] == newest:
                entry = want.setdefault((*name, r["fy"]), [newest, 0.0, min(m["base_year"] for m in members), len({line_of(m) for m in members})])
                entry[1] += r["amount"]
    found = J.account_panel(history).collect()
    assert len(found) == len(want) and max(r["lines"] for r in found) > 1
    assert {(*line_of(r), r["fy"]): [r["base_year"], r["amount"], r["first_release"], r["lines"]] for r in found} == want


def test_panel_follows_an_account_through_three_codes(spark):
    codes = {2010: "A", 2011: "B", 2012: "C"}
    rows = [(code, release, fy, float(fy)) for release, code in codes.items() for fy in range(2000, 2009)]
    rows += [("gone", 2010, 2005, 4.0), ("gone", 2010, 2005, 6.0)]
    found = J.account_panel(made_up(spark, rows)).collect()
    assert {(r["account_code"], r["fy"]) for r in found} == {("C", fy) for fy in range(2000, 2009)} | {("gone", 2005)}
    assert {(r["base_year"], r["first_release"], r["lines"]) for r in found if r["account_code"] == "C"} == {(2012, 2010, 3)}
    assert [(r["amount"], r[REAL], r["lines"]) for r in found if r["account_code"] == "gone"] == [(10.0, 5.0, 1)]


def test_drivers_against_plain_version(spark, small, history):
    tables = load_budget_tables(spark, small)
    deflators = deflator_history(tables.price_sheets, tables.index_base_map)
    index = {(r["table_base_year"], r["fy"]): r["index"] for r in deflators.collect()}
    recoded = {(r["base_year"], line_of(r, side)) for r in recoded_account_lines(history).collect() for side in ("old_", "new_")}
    rows, listed = history.collect(), defaultdict(set)
    for r in rows:
        listed[line_of(r)].add(r["base_year"])
    want = defaultdict(lambda: [0.0] * 5)
    for r in rows:
        for release, new in ((r["base_year"], 1), (r["base_year"] + 1, 0)):
            if 2009 <= release <= 2022 and release - 1 <= r["fy"] <= release + 3:
                sums, line = want[release, r["function_code"], r["fy"]], line_of(r)
                sums[new] += r["amount"]
                if not ({release, release - 1} <= listed[line] or (release, line) in recoded):
                    sums[2 if new else 3] += r["amount"] if new else -r["amount"]
                elif not new:
                    sums[4] += r["amount"]
    found = {(r["base_year"], r["function_code"], r["fy"]): r for r in J.projection_change_drivers(history, deflators).collect()}
    assert found.keys() == want.keys() and recoded
    for (release, function, fy), (before, after, added, dropped, kept) in want.items():
        row = found[release, function, fy]
        assert [row[c] for c in ("previous_amount", "amount", "added", "dropped")] == pytest.approx([before, after, added, dropped])
        used = [index.get(k) for k in ((release, fy), (release, release - 3), (release - 1, fy), (release - 1, release - 3))]
        if all(used):
            price = kept * (used[0] / used[1] / (used[2] / used[3]) - 1)
            assert row["price_change"] == pytest.approx(price, abs=1e-3)
            assert row["real_change"] == pytest.approx(after - before - added - dropped - price, abs=1e-3)
        else:
            assert row["price_change"] is None and row["real_change"] is None


def test_ranges_against_plain_version(history):
    sums = defaultdict(float)
    for r in history.collect():
        sums[r["function_code"], r["base_year"], r["fy"]] += r["amount"]
    want = {}
    for (function, release, fy), projected in sums.items():
        if release == 2022 and fy >= 2022:
            products = []
            for earlier in range(2008, 2022):
                year = earlier + fy - 2022
                divisor, actual = sums.get((function, earlier, year)), sums.get((function, year + 2, year))
                if divisor and actual is not None:
                    products.append(actual / divisor * projected)
            want[function, fy] = [projected, len(products), *([min(products), median(products), max(products)] if products else [None] * 3)]
    found = {(r[0], r[1]): list(r[2:]) for r in J.projection_ranges(history).collect()}
    assert found.keys() == want.keys() and want
    assert all(found[k] == pytest.approx(want[k]) for k in want)


def test_range_by_hand(spark):
    rows = [("A", 2010, 2012, 50.0), ("A", 2014, 2012, 60.0), ("A", 2011, 2013, 10.0), ("A", 2015, 2013, 5.0), ("A", 2022, 2024, -100.0), ("A", 2022, 2022, 7.0)]
    found = {tuple(r)[1:] for r in J.projection_ranges(made_up(spark, rows)).collect()}
    assert found == {(2024, -100.0, 2, -120.0, -85.0, -50.0), (2022, 7.0, 0, None, None, None)}


def test_delays_count_from_the_first_landing_of_either_type(spark):
    later = T0 + dt.timedelta(days=1, hours=12)
    rows = [(1, "BUDGET-2020-DB-1.xls", 0, T0), (2, "BUDGET-2020-DB-2.xls", 0, T0), (3, "BUDGET-2020-DB-2.xls", 0, later), (4, "BUDGET-2021-DB-2.csv", 1, later), (5, "notes.txt", 0, later), (6, "notes.txt", 0, T0)]
    found = landing_delay(spark.createDataFrame(rows, "batch_id long, source_file string, chunk int, landed_at timestamp")).collect()
    assert [(r["batch_id"], r["base_year"], r["budget_type"], r["first_landed_at"], r["days"]) for r in found] == [(3, 2020, "outlays", T0, 1.5)]
