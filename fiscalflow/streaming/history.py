"""Incremental upkeep of the account history as chunks land or re-land.

The stored part of each history row depends only on its own landing
(cells, layout, lookup, labels). It is stored per sheet row, with the amounts of
all years in an array, and becomes a row per year when the history is read. Two things depend on the whole table and
are applied when the history is read, so they never force a rewrite: the
table-wide discretionary test of the original BCA label (an OR over one
flag per stored chunk) and the constant-dollar indices (a broadcast join on
the target release's price table, so a revised price table takes effect on
the next read).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fiscalflow.operators import classify as C
from fiscalflow.operators.cells import wide_from_rows
from fiscalflow.plans.history import PACKED_COLUMNS, SECURITY_RULE, Refresh, finish_history, packed_history, target_indices, unpacked_history
from fiscalflow.sources.tables import BudgetTables
from fiscalflow.streaming.store import ChunkStore

def packed_history_schema() -> T.StructType:
    fields = []
    for c in PACKED_COLUMNS:
        if c == "base_year":
            t = T.IntegerType()
        elif c == SECURITY_RULE:
            t = T.BooleanType()
        else:
            t = T.StringType()
        fields.append(T.StructField(c, t))
    amount = T.StructType([T.StructField("fy", T.IntegerType()), T.StructField("amount", T.DoubleType())])
    return T.StructType([*fields, T.StructField("amounts", T.ArrayType(amount))])


SHEET_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("sheet_row", T.LongType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)


def history_store(spark: SparkSession, path: str) -> ChunkStore:
    return ChunkStore(spark, path, packed_history_schema())


def sheet_row_store(spark: SparkSession, path: str) -> ChunkStore:
    return ChunkStore(spark, path, SHEET_ROWS_SCHEMA)


def history_builder(static: BudgetTables, refresh: Refresh):
    """Payload builder for ``ChunkStore.apply``: stored history rows of the
    refresh's budget type and one discretionary flag per chunk."""

    def build(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        wide = wide_from_rows(rows, static.sheet_headers, keep=("chunk",))
        flags = (
            wide.where(F.size("years") > 0)
            .groupBy("source_file", "chunk")
            .agg(F.max(C.is_discretionary()).alias("any_discretionary"))
        )
        packed = packed_history(
            wide.where(F.col("budget_type") == F.lit(refresh.budget_type)),
            static.budget_subfunctions,
            keep=("source_file", "chunk"),
        )
        return packed, flags

    return build


def sheet_row_builder(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Payload builder that stores the sheet rows unchanged."""
    flags = rows.select("source_file", "chunk", F.lit(None).cast("boolean").alias("any_discretionary")).limit(0)
    return rows.select("batch_id", "sheet_row", "cells", "source_file", "chunk"), flags


def landings_after(load_batches: DataFrame, mark: tuple | None, until=None) -> DataFrame:
    """Landings newer than the high-water mark (landed_at, batch_id), up to
    ``until`` (a timestamp, inclusive) when given."""
    out = load_batches
    if mark is not None:
        ts, bid = F.lit(mark[0]).cast("timestamp"), F.lit(mark[1]).cast("bigint")
        out = out.where((F.col("landed_at") > ts) | ((F.col("landed_at") == ts) & (F.col("batch_id") > bid)))
    if until is not None:
        out = out.where(F.col("landed_at") <= F.lit(until))
    return out


def update_history(
    spark: SparkSession,
    tables: BudgetTables,
    path: str,
    refresh: Refresh = Refresh(),
    until=None,
) -> int:
    """One incremental run: apply every landing newer than the last
    completed run (up to ``until``) to the history store at ``path``.
    Returns the number of chunks whose rows were replaced."""
    store = history_store(spark, path)
    new = landings_after(tables.load_batches, store.high_water_mark(), until)
    return store.apply(new, tables.account_sheets, history_builder(tables, refresh))


def stored_history(spark: SparkSession, path: str, static: BudgetTables, refresh: Refresh = Refresh()) -> DataFrame:
    """The account history as of the last run: stored rows, the table-wide
    discretionary test over the stored chunks' flags, and the indices of
    the target release's current price table."""
    store = history_store(spark, path)
    flags = store.manifest().where(F.col("budget_type") == F.lit(refresh.budget_type))
    gate = flags.agg(F.max("any_discretionary")).scalar()
    local = unpacked_history(store.payload())
    return finish_history(local, gate, target_indices(static, refresh), refresh)


def update_sheet_rows(spark: SparkSession, tables: BudgetTables, path: str, until=None) -> int:
    """One incremental run of the current-sheet-row store."""
    store = sheet_row_store(spark, path)
    new = landings_after(tables.load_batches, store.high_water_mark(), until)
    return store.apply(new, tables.account_sheets, sheet_row_builder)


def stored_sheet_rows(spark: SparkSession, path: str) -> DataFrame:
    """Current sheet rows as stored: (batch_id, sheet_row, source_file,
    chunk, cells)."""
    return sheet_row_store(spark, path).payload().select("batch_id", "sheet_row", "source_file", "chunk", "cells")


def run_cuts(load_batches: DataFrame, runs: int) -> list:
    """``runs`` landed_at cut points splitting the landings into runs of
    similar size (approximate quantiles; only the cut points reach the
    driver)."""
    epoch = load_batches.select(F.unix_micros("landed_at").cast("double").alias("t"))
    probs = [i / runs for i in range(1, runs)]
    cuts = epoch.approxQuantile("t", probs, 0.001) if probs else []
    import datetime as _dt

    points = [_dt.datetime.fromtimestamp(c / 1e6, tz=_dt.timezone.utc) for c in cuts]
    return sorted(set(points)) + [None]
