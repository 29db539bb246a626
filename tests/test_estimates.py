"""Approximate and sampled outputs stay within their stated bounds of the
exact answers."""

import math

from pyspark.sql import functions as F

from fiscalflow import jobs
from fiscalflow.plans import reports as R


def test_distinct_lines_within_two_percent(spark, small):
    est = {(r["budget_type"], r["base_year"]): r["lines_estimate"] for r in jobs.approx_distinct_account_lines(spark, small).collect()}
    both = jobs.account_history(spark, small).unionByName(jobs.account_history_budget_authority(spark, small))
    exact = both.groupBy("budget_type", "base_year").agg(F.count_distinct(F.struct(*R.LINE_KEY)).alias("n")).collect()
    assert est and len(est) == len(exact)
    for r in exact:
        assert abs(est[(r["budget_type"], r["base_year"])] - r["n"]) <= 0.02 * r["n"]


def test_quantiles_within_one_percent_of_rank(spark, small):
    got = {r["function_code"]: r for r in jobs.approx_amount_quantiles(spark, small).collect()}
    current = jobs.current_accounts(spark, small).select("function_code", "amount").collect()
    groups = {}
    for r in current:
        groups.setdefault(r["function_code"], []).append(r["amount"])
    assert set(groups) == set(got)
    for code, values in groups.items():
        values.sort()
        n = len(values)
        assert got[code]["rows"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[code][col]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_sample_size_and_membership(spark, small):
    current = jobs.current_accounts(spark, small)
    n = current.count()
    sample = jobs.sampled_account_audit(spark, small, seed=7)
    k = sample.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 1
    assert sample.subtract(current).count() == 0
