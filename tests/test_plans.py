"""Plan shape: the fact path stays in the JVM, joins lookups by broadcast
and reads only the columns it needs."""

from fiscalflow import jobs, steps
from fiscalflow.plans.history import account_history, current_accounts, release_history
from fiscalflow.sources.tables import load_budget_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_has_no_python_and_no_shuffle_join(spark, small):
    plan = _plan(jobs.account_history(spark, small))
    assert "BroadcastHashJoin" in plan
    for node in ("BatchEvalPython", "ArrowEvalPython", "SortMergeJoin", "ShuffledHashJoin", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_sheets_stay_in_place_beside_large_manifests(spark, small):
    """Many landings or price tables make the small tables exceed Spark's own
    limit; the sheet and history rows must not be shuffled for that."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100")
    try:
        plans = [_plan(query(spark, small)) for query in (
            jobs.account_history, jobs.account_history_budget_authority, jobs.account_history_by_release_year,
            steps.drop_zero_amounts, steps.attach_budget_function,
        )]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    for plan in plans:
        sheets = next(i for i, line in enumerate(plan.splitlines()) if "account_sheets" in line)
        above = "\n".join(line for line in plan.splitlines()[:sheets])
        assert "Exchange hashpartitioning" not in above and "SortMergeJoin" not in above


def test_reports_aggregate_partially(spark, small):
    plan = _plan(jobs.agency_totals_by_year(spark, small))
    assert plan.count("HashAggregate") >= 2 or "partial_" in plan


def test_scan_reads_only_needed_columns(spark, small):
    plan = _plan(jobs.landing_row_count_check(spark, small))
    scans = [line for line in plan.splitlines() if "account_sheets" in line and "ReadSchema" in line]
    assert scans and all("cells" not in line for line in scans)


def test_history_scan_reads_only_batch_and_cells(spark, small):
    plan = _plan(jobs.account_history(spark, small))
    scans = [line for line in plan.splitlines() if "account_sheets" in line and "ReadSchema" in line]
    assert scans
    for line in scans:
        schema = line[line.index("ReadSchema: "):]
        assert "sheet_row" not in schema and "cells" in schema


def test_target_release_reads_its_own_landings(spark, small):
    t = load_budget_tables(spark, small)
    plan = release_history(t)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(batch_id" in plan and "LessThanOrEqual(batch_id" in plan
    found, want = release_history(t), current_accounts(account_history(t))
    assert found.count() == want.count() > 0 and found.exceptAll(want).isEmpty()
