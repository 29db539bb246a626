"""Account lines with all their amounts in one row. All accounts and amounts that
are not read from the tables are made up for the tests."""

import re

import pytest

from fiscalflow import jobs
from fiscalflow.functions.text import AMOUNT_NUMBER_PATTERN, parse_amount


@pytest.mark.parametrize("job", [jobs.account_revisions_between_releases, jobs.outlay_rates, jobs.budget_authority_vs_outlays])
def test_amounts_are_not_shuffled_one_by_one(spark, small, job):
    plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    assert any("account_code" in k for k in keys) and not any("account_code" in k and "fy#" in k for k in keys)


def test_amounts_read_alike_with_and_without_search(spark):
    texts = ["0", "-0", "12", "-3", " 12 ", "+7", "00012", "12\n", "1,250", "(9)", "12 est.", "n.a.", "", "-", "--5", "1e3", ".5", "9" * 18, "9" * 25, "1 2"]
    found = spark.createDataFrame([(t,) for t in [*texts, None]], "cell string").select("cell", parse_amount("cell").alias("n")).collect()
    number = lambda t: re.search(AMOUNT_NUMBER_PATTERN, t or "")
    assert [repr(r["n"]) for r in found] == [repr(float(m[0].replace(",", "")) if (m := number(r["cell"])) else None) for r in found]
