"""Streaming merges of landings equal the batch jobs, also after a restart
from the checkpoint."""

import pytest
from pyspark.sql import functions as F

from fiscalflow.plans import history as H
from fiscalflow.plans import reports as R
from fiscalflow.session import work_folder
from fiscalflow.sources.tables import load_budget_tables
from fiscalflow.streaming import streams as S
from fiscalflow.streaming.history import run_cuts
from frames import same_bag


def _deliver(t, source, cuts, start=0):
    """Write landed records of the given landing-time windows, one file per
    window, as deliveries of a file stream."""
    records = S.landed_records(t.account_sheets, t.load_batches)
    lower = cuts[start - 1] if start else None
    for i in range(start, len(cuts)):
        part = records
        if lower is not None:
            part = part.where(F.col("landed_at") > F.lit(lower))
        if cuts[i] is not None:
            part = part.where(F.col("landed_at") <= F.lit(cuts[i]))
        part.repartition(3).write.parquet(f"{source}/delivery={i:04d}")
        lower = cuts[i]


@pytest.fixture(scope="module")
def streamed(spark, small):
    t = load_budget_tables(spark, small)
    source, store, chk = (work_folder(spark, n) for n in ("src", "store", "chk"))
    cuts = run_cuts(t.load_batches, 4)
    _deliver(t, source, cuts[:2])
    S.stream_account_history(spark, source, store, chk, t)
    # The query stops; more deliveries arrive; it restarts from its checkpoint.
    _deliver(t, source, cuts, start=2)
    S.stream_account_history(spark, source, store, chk, t)
    return t, source, store


def test_stream_equals_batch_history(spark, streamed):
    t, _, store = streamed
    got = S.published_history(spark, store, t).collect()
    assert same_bag(got, H.account_history(t).collect()) is None


def test_stream_defense_topline(spark, streamed):
    t, _, store = streamed
    got = S.published_defense_topline(spark, store, t).collect()
    want = R.defense_topline_by_release(H.defense_compilation(H.account_history(t))).collect()
    assert same_bag(got, want) is None


def test_landing_monitor(spark, streamed):
    t, _, store = streamed
    got = {r["source_file"]: r.asDict() for r in S.landing_monitor(spark, store).collect()}
    landings = t.load_batches.collect()
    per_batch = {}
    for r in t.account_sheets.select("batch_id").collect():
        per_batch[r["batch_id"]] = per_batch.get(r["batch_id"], 0) + 1
    newest = {}
    for r in landings:
        key = (r["source_file"], r["chunk"])
        if key not in newest or (r["landed_at"], r["batch_id"]) > newest[key]:
            newest[key] = (r["landed_at"], r["batch_id"])
    current = {v[1] for v in newest.values()}
    want = {}
    for r in landings:
        w = want.setdefault(r["source_file"], {"landings": 0, "chunks": set(), "current_rows": 0,
                                               "superseded_rows": 0, "last_landed_at": r["landed_at"]})
        w["landings"] += 1
        w["chunks"].add(r["chunk"])
        n = per_batch.get(r["batch_id"], 0)
        w["current_rows" if r["batch_id"] in current else "superseded_rows"] += n
        w["last_landed_at"] = max(w["last_landed_at"], r["landed_at"])
    assert set(got) == set(want)
    for f, w in want.items():
        g = got[f]
        assert (g["landings"], g["chunks"], g["current_rows"], g["superseded_rows"], g["last_landed_at"]) == (
            w["landings"], len(w["chunks"]), w["current_rows"], w["superseded_rows"], w["last_landed_at"])


def test_late_landings(spark, streamed, small):
    t, source, _ = streamed
    sink, chk = work_folder(spark, "late"), work_folder(spark, "late-chk")
    got = {r["batch_id"]: r["newest_release_seen"] for r in S.stream_late_landings(spark, source, sink, chk).collect()}
    lb = [r for r in t.load_batches.collect()]
    from fiscalflow.functions.text import BUDGET_AUTHORITY, OUTLAYS
    import re

    def tags(name):
        m = re.match(r"^BUDGET-(\d{4})-DB-([12])\.", name)
        return (int(m.group(1)), OUTLAYS if m.group(2) == "2" else BUDGET_AUTHORITY) if m else (None, None)

    want = {}
    for r in lb:
        y, k = tags(r["source_file"])
        if y is None:
            continue
        earlier = [tags(o["source_file"])[0] for o in lb if tags(o["source_file"])[1] == k and o["landed_at"] < r["landed_at"]]
        newest = max(earlier, default=None)
        if newest is not None and newest > y:
            want[r["batch_id"]] = newest
    assert got == want
