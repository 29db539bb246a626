"""Comparisons of releases and landings against values worked out by hand and
plain versions in Python. All accounts and amounts are made up for the tests."""

import datetime as dt
import re
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from builders import INDEX_2022, T0, header_rows, price_rows, sheet_row, tables
from fiscalflow import jobs
from fiscalflow.plans import comparisons as K
from fiscalflow.plans import quality as Q
from fiscalflow.plans.reports import LINE_KEY

YEARS = [2019, 2020, 2021, 2022]
FILE = "BUDGET-2022-DB-2.xlsx"


def line(account, **amounts):
    return sheet_row("007", "Bureau", account, "Acct", "51", "Mandatory", YEARS, {int(k[1:]): v for k, v in amounts.items()})


@pytest.fixture(scope="module")
def landed(spark):
    """One chunk that landed three times, one that landed once, a row without
    a manifest entry and a repeated row."""
    landings = [(1, FILE, 0, T0), (2, FILE, 0, T0 + dt.timedelta(days=1)), (3, FILE, 0, T0 + dt.timedelta(days=2)), (4, FILE, 1, T0)]
    first = [line("A", y2019="12,345", y2020="5"), line("B", y2021="7")]
    second = [line("A", y2019="12345", y2020="6"), line("B", y2021="7")]
    third = [line("A", y2019="12345", y2020="6"), line("C", y2022="-1"), line(None, y2022="3"), line("D")]
    rows = [(b, i + 1, r) for b, sheet in ((1, first), (2, second), (3, third), (4, first)) for i, r in enumerate(sheet)]
    return tables(spark, landings, header_rows(FILE, YEARS), [*rows, rows[2], (99, 1, ["x"])], price_rows("2022_tbl.10.1.xlsx", INDEX_2022))


def test_corrections_by_later_landings(landed):
    found = {(r["batch_id"], r["previous_batch_id"], r["account_code"], r["fy"], r["previous_amount"], r["amount"], r["correction"])
             for r in K.relanding_corrections(landed).collect()}
    assert found == {
        (2, 1, "A", 2020, 5000.0, 6000.0, 1000.0),
        (3, 2, "B", 2021, 7000.0, 0.0, -7000.0),
        (3, 2, "C", 2022, 0.0, -1000.0, -1000.0),
        (3, 2, None, 2022, 0.0, 3000.0, 3000.0),
    }


def test_corrections_group_lines_not_their_years(landed):
    plan = K.relanding_corrections(landed)._jdf.queryExecution().optimizedPlan().toString()
    grouped = re.findall(r"Aggregate \[([^\]]*)\]", plan)
    assert any("account_code#" in keys for keys in grouped) and not any("fy#" in keys for keys in grouped)


def test_rows_of_every_chunk_are_accounted_for(landed):
    columns = ["chunk", "batch_id", "delivered_rows", "superseded_rows", "quarantined_rows", "history_rows", "overlap_rows", "unused_rows"]
    found = {tuple(r) for r in Q.chunk_reconciliation(landed).select(columns).collect()}
    assert found == {(0, 3, 4, 5, 1, 3, 1, 1), (1, 4, 2, 0, 0, 2, 0, 0), (None, None, 1, 0, 1, 0, 0, 0)}


def test_reconciliation_adds_up(spark, small):
    rows = jobs.chunk_reconciliation(spark, small).collect()
    assert sum(r["delivered_rows"] + r["superseded_rows"] for r in rows) == spark.read.parquet(f"{small}/account_sheets.parquet").count()
    assert all(r["delivered_rows"] == r["quarantined_rows"] + r["history_rows"] - r["overlap_rows"] + r["unused_rows"] for r in rows)
    assert sum(r["quarantined_rows"] for r in rows) == jobs.quarantine_account_rows(spark, small).count()


def test_release_years_keep_their_own_dollars(spark, small):
    rows = jobs.account_history_by_release_year(spark, small).collect()
    assert len(rows) == jobs.account_history(spark, small).count()
    own = [r for r in rows if r["fy"] == r["base_year"] and r["deflator_index_release"] is not None]
    assert own and all(r["amount_deflated_release"] == r["amount"] for r in own)
    assert all(r["deflator_index_link"] == 1.0 for r in rows if r["base_year"] == 2022)


def test_category_index_by_hand(spark):
    prices = [("2022_tbl.10.1.xlsx", n, [str(fy), "1000", "1.0", "1.0", security, other])
              for n, (fy, security, other) in enumerate([(2020, "0.9", "0.5"), (2021, "0", "x"), (2022, "1.2", "2.0")], start=1)]
    t = tables(spark, [], [], [], prices)
    history = spark.createDataFrame(
        [(fy, flag, 60.0) for fy, flag in product([2019, 2020, 2021, 2022], ["yes", "no"])], "fy int, national_defense string, amount double"
    )
    found = {(r["fy"], r["national_defense"]): r["amount_deflated_category_2022"] for r in K.category_deflated_accounts(history, t).collect()}
    assert found == {
        (2019, "yes"): None, (2019, "no"): None, (2020, "yes"): pytest.approx(80.0), (2020, "no"): pytest.approx(240.0),
        (2021, "yes"): None, (2021, "no"): None, (2022, "yes"): 60.0, (2022, "no"): 60.0,
    }


def test_recoded_lines_against_all_pairs(spark, small):
    history = jobs.account_history(spark, small).select(*LINE_KEY, "base_year", "fy", "amount").cache()
    sums = defaultdict(lambda: defaultdict(float))
    for r in history.collect():
        sums[r["base_year"], tuple(r[c] for c in LINE_KEY)][r["fy"]] += r["amount"]
    lines = defaultdict(set)
    for release, key in sums:
        lines[release].add(key)
    want = set()
    for release in range(2009, 2023):
        past = lambda of, key: {(fy, a) for fy, a in sums[of, key].items() if a and fy <= release - 3}
        gone = {k: past(release - 1, k) for k in lines[release - 1] - lines[release]}
        for new in lines[release] - lines[release - 1]:
            b = past(release, new)
            for old, a in gone.items():
                equal, either = len(a & b), len({fy for fy, _ in a | b})
                if equal >= 5 and 2 * equal >= either:
                    want.add((release, *old, *new, equal, either))
    found = [tuple(r) for r in K.recoded_account_lines(history).collect()]
    assert want and len(found) == len(want) and set(found) == want


def test_rates_are_the_best_that_are_not_negative():
    rng = np.random.default_rng(3)
    for _ in range(20):
        x, y = rng.normal(size=(30, 3)), rng.normal(size=30)
        rates = K.nonnegative_rates(x.T @ x, x.T @ y)
        slope = x.T @ (x @ rates - y)
        assert rates.min() >= 0 and slope.min() > -1e-9 and np.allclose(slope * rates, 0)


def test_spending_over_two_years_is_found(spark):
    rows = []
    for account, granted in (("A", {2000: 100.0, 2003: 50.0}), ("B", {2010: 10.0})):
        for fy, amount in granted.items():
            rows += [("budget.authority", account, fy, amount), ("outlays", account, fy, amount * 0.75), ("outlays", account, fy + 2, amount * 0.25)]
    history = spark.createDataFrame(rows, "budget_type string, account_code string, fy int, amount double").selectExpr(
        "*", "2022 AS base_year", "'050' AS function_code", *[f"'x' AS {c}" for c in LINE_KEY if c != "account_code"]
    )
    found = K.outlay_rates(history.replace("budget.authority", K.BUDGET_AUTHORITY)).collect()
    assert {r["lag"]: round(r["rate"], 6) for r in found} == {0: 0.75, 1: 0.0, 2: 0.25, 3: 0.0, 4: 0.0, 5: 0.0}
    # Years in which a line spends or had authority in the five years before.
    assert {r["observations"] for r in found} == {9 + 6}
