"""The chunk store: incremental runs, re-landings and repeated runs give
the same table as the batch job over all landings."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import T0, header_rows, price_rows, sheet_row, tables, INDEX_2022
from fiscalflow.plans import history as H
from fiscalflow.session import work_folder
from fiscalflow.sources.tables import load_budget_tables
from fiscalflow.streaming import history as IH
from frames import same_bag


def test_runs_equal_batch_history(spark, small):
    t = load_budget_tables(spark, small)
    path = work_folder(spark, "test-incremental")
    for cut in IH.run_cuts(t.load_batches, 3):
        IH.update_history(spark, t, path, until=cut)
    stored = IH.stored_history(spark, path, t).collect()
    assert same_bag(stored, H.account_history(t).collect()) is None
    # A repeated run finds nothing new and changes nothing.
    assert IH.update_history(spark, t, path) == 0
    assert same_bag(IH.stored_history(spark, path, t).collect(), stored) is None


def test_sheet_row_store_equals_current_rows(spark, small):
    from fiscalflow.operators.landings import current_sheet_rows

    t = load_budget_tables(spark, small)
    path = work_folder(spark, "test-rows")
    for cut in IH.run_cuts(t.load_batches, 2):
        IH.update_sheet_rows(spark, t, path, until=cut)
    got = IH.stored_sheet_rows(spark, path).collect()
    assert same_bag(got, current_sheet_rows(t.account_sheets, t.load_batches).collect()) is None


def test_relanding_replaces_rows_even_when_empty(spark):
    f = "BUDGET-2022-DB-2.xlsx"
    years = [2021, 2022]
    headers = header_rows(f, years)
    first = sheet_row("007", "B", "A", "Acct", "51", "Discretionary", years, {2022: "5"})
    fixed = sheet_row("007", "B", "A", "Acct", "51", "Discretionary", years, {2022: "7"})
    prices = price_rows("2022_tbl.10.1.xlsx", INDEX_2022)
    t1, t2, t3 = T0, T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=2)
    landings = [(1, f, 0, t1), (2, f, 0, t2), (3, f, 1, t1), (4, f, 1, t3)]
    sheets = [(1, 1, first), (2, 1, fixed), (3, 1, first)]  # landing 4 re-lands chunk 1 with no rows
    t = tables(spark, landings, headers, sheets, prices)
    path = work_folder(spark, "test-relanding")
    IH.update_history(spark, t, path, until=t1)
    assert sorted(r["amount"] for r in IH.stored_history(spark, path, t).collect()) == [5000.0, 5000.0]
    IH.update_history(spark, t, path)
    assert [r["amount"] for r in IH.stored_history(spark, path, t).collect()] == [7000.0]
    assert same_bag(IH.stored_history(spark, path, t).collect(), H.account_history(t).collect()) is None


def test_run_stopped_before_commit_leaves_no_trace(spark, small, monkeypatch):
    from fiscalflow.streaming.store import ChunkStore

    t = load_budget_tables(spark, small)
    path = work_folder(spark, "test-stopped")
    cuts = IH.run_cuts(t.load_batches, 2)
    IH.update_history(spark, t, path, until=cuts[0])
    before = IH.stored_history(spark, path, t).collect()

    original = ChunkStore._write

    def stop_at_commit(self, df, name, run_id, partition=None):
        if name == "runs":
            raise RuntimeError("stopped")
        return original(self, df, name, run_id, partition)

    monkeypatch.setattr(ChunkStore, "_write", stop_at_commit)
    with pytest.raises(RuntimeError):
        IH.update_history(spark, t, path)
    monkeypatch.setattr(ChunkStore, "_write", original)
    # The stopped run wrote rows and pointers but no commit: nothing changed.
    assert same_bag(IH.stored_history(spark, path, t).collect(), before) is None
    IH.update_history(spark, t, path)
    assert same_bag(IH.stored_history(spark, path, t).collect(), H.account_history(t).collect()) is None


def test_landing_in_parts_is_stored_whole_and_once(spark, small):
    """Half of every landing's rows come in one run and half in the next; a
    repeated run adds nothing."""
    t = load_budget_tables(spark, small)
    path = work_folder(spark, "test-parts")
    store, build = IH.history_store(spark, path), IH.history_builder(t, H.Refresh())
    for half in (0, 1, 1):
        rows = t.account_sheets.where(F.col("sheet_row") % 2 == half)
        store.apply(t.load_batches, rows, build, name=f"half {half}")
    assert same_bag(IH.stored_history(spark, path, t).collect(), H.account_history(t).collect()) is None


def test_runs_read_only_new_landings(spark, small):
    t = load_budget_tables(spark, small)
    seen = []

    def build(rows):
        seen.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return IH.sheet_row_builder(rows)

    one = t.load_batches.orderBy(F.desc("batch_id")).limit(1)
    newest = one.first()["batch_id"]
    IH.sheet_row_store(spark, work_folder(spark, "test-range")).apply(one, t.account_sheets, build)
    assert f">= {newest}" in seen[0] and f"<= {newest}" in seen[0]


def test_store_holds_a_row_per_sheet_row(spark, small):
    """Years become rows when the history is read, so a run moves and writes no
    more rows than have landed."""
    t = load_budget_tables(spark, small)
    path = work_folder(spark, "test-packed")
    IH.update_history(spark, t, path)
    assert IH.history_store(spark, path).payload().count() <= t.account_sheets.count()
    assert same_bag(IH.stored_history(spark, path, t).collect(), H.account_history(t).collect()) is None


def test_chunks_of_a_file_share_a_folder(spark):
    """Landings come in chunks of some hundred rows, so a folder for each would
    make listing the store the main work."""
    at = dt.datetime(2021, 5, 1)
    landings = spark.createDataFrame([(i, "BUDGET-2022-DB-2.csv", i, at) for i in range(30)], "batch_id long, source_file string, chunk int, landed_at timestamp")
    rows = spark.createDataFrame([(i, 1, [str(i)]) for i in range(30)], "batch_id long, sheet_row long, cells array<string>")
    store = IH.sheet_row_store(spark, work_folder(spark, "test-folders"))
    assert store.apply(landings, rows, IH.sheet_row_builder) == 30
    stored = store.payload()
    assert {(r["chunk"], r["cells"][0]) for r in stored.collect()} == {(i, str(i)) for i in range(30)}
    assert len({path.rsplit("/", 1)[0] for path in stored.inputFiles() if "/payload/" in path}) == 1
