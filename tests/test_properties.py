"""Laws the pipeline keeps on the landed tables and on generated
manifests."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fiscalflow.operators import cells as CE
from fiscalflow.operators.landings import current_landings, current_sheet_rows
from fiscalflow.plans import history as H
from fiscalflow.sources.tables import load_budget_tables
from frames import same_bag


def test_unpivot_conserves_the_sum(spark, small):
    t = load_budget_tables(spark, small)
    wide = CE.wide_account_rows(t.account_sheets, t.load_batches, t.sheet_headers)
    from fiscalflow.functions.text import parse_amount_dollars

    per_row = wide.select(
        F.aggregate(F.transform("years", lambda y: parse_amount_dollars(CE.cell_at("cells", y["pos"]))), F.lit(0.0),
                    lambda a, b: a + b).alias("s")
    ).agg(F.sum("s")).first()[0]
    long = CE.account_year_cells_from_wide(wide).agg(F.sum("amount")).first()[0]
    assert abs(per_row - long) <= 1e-9 * abs(long)


def test_lookups_keep_the_row_count(spark, small):
    t = load_budget_tables(spark, small)
    cells = CE.account_year_cells(t.account_sheets, t.load_batches, t.sheet_headers)
    nonzero = cells.where((F.col("budget_type") == "outlays") & (F.col("amount") != 0)).count()
    assert H.account_history(t).count() == nonzero


def test_outputs_are_subsets_of_the_history(spark, small):
    t = load_budget_tables(spark, small)
    history = H.account_history(t)
    assert H.current_accounts(history).exceptAll(history).count() == 0
    assert H.defense_compilation(history).exceptAll(history).count() == 0


def test_row_order_and_partitioning_do_not_matter(spark, small):
    t = load_budget_tables(spark, small)
    shuffled = t.with_landings(
        t.account_sheets.repartition(3).orderBy(F.rand(11)), t.load_batches.repartition(5).orderBy(F.rand(3))
    )
    assert same_bag(H.account_history(shuffled).collect(), H.account_history(t).collect()) is None
    a = current_sheet_rows(shuffled.account_sheets, shuffled.load_batches).collect()
    assert same_bag(a, current_sheet_rows(t.account_sheets, t.load_batches).collect()) is None


T0 = dt.datetime(2020, 1, 1)
landing = st.tuples(
    st.sampled_from(["BUDGET-2021-DB-1.xls", "BUDGET-2021-DB-2.csv", "BUDGET-2022-DB-2.xlsx"]),
    st.integers(0, 2),
    st.integers(0, 4),
)


@settings(max_examples=10, deadline=None)
@given(st.lists(landing, min_size=1, max_size=25))
def test_current_landing_is_latest_then_largest_batch(spark, rows):
    # Made-up manifests with many ties in landing time.
    manifest = [(i + 1, f, c, T0 + dt.timedelta(days=d)) for i, (f, c, d) in enumerate(rows)]
    df = spark.createDataFrame(
        [(b, f, c, t, 0, None) for b, f, c, t in manifest],
        "batch_id bigint, source_file string, chunk int, landed_at timestamp, declared_rows bigint, byte_size bigint",
    )
    got = {(r["source_file"], r["chunk"]): r["batch_id"] for r in current_landings(df).collect()}
    want = {}
    for b, f, c, t in manifest:
        key = (f, c)
        if key not in want or (t, b) > want[key][0]:
            want[key] = ((t, b), b)
    assert got == {k: v[1] for k, v in want.items()}
