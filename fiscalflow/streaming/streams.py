"""Structured Streaming jobs over landings as they arrive.

The input stream carries landed records: one manifest record per landing
(batch_id, source_file, chunk, landed_at, declared_rows, byte_size, with
null sheet_row and cells) and one record per landed sheet row of that
landing. The records of a landing may be spread over files and
micro-batches.

Every micro-batch is merged into a ``ChunkStore`` with ``foreachBatch``.
Each merge bears the number of its micro-batch, so a restart from the stream
checkpoint neither loses nor doubles rows, and the
stored result does not depend on arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fiscalflow.functions.text import release_budget_type, release_year
from fiscalflow.plans.history import Refresh, current_accounts, defense_compilation
from fiscalflow.plans.reports import defense_topline_by_release
from fiscalflow.sources.tables import BudgetTables
from fiscalflow.streaming.history import history_builder, history_store, stored_history
from fiscalflow.streaming.store import ChunkStore

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("chunk", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("declared_rows", T.LongType()),
        T.StructField("byte_size", T.LongType()),
        T.StructField("sheet_row", T.LongType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)

MANIFEST_COLUMNS = ["batch_id", "source_file", "chunk", "landed_at", "declared_rows", "byte_size"]


def landed_records(account_sheets: DataFrame, load_batches: DataFrame) -> DataFrame:
    """Landings and their rows as one record set in the stream's shape:
    manifest records plus row records joined with their landing."""
    manifest = load_batches.select(
        *MANIFEST_COLUMNS, F.lit(None).cast("bigint").alias("sheet_row"), F.lit(None).cast("array<string>").alias("cells")
    )
    rows = account_sheets.join(load_batches.select(*MANIFEST_COLUMNS), "batch_id").select(
        *MANIFEST_COLUMNS, "sheet_row", "cells"
    )
    return manifest.unionByName(rows)


def read_landed_stream(spark: SparkSession, source: str, files_per_trigger: int = 32) -> DataFrame:
    """Stream of landed records from Parquet files under ``source``
    (one sub-folder per delivery)."""
    return (
        spark.readStream.schema(LANDED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(f"{source.rstrip('/')}/*/")
    )


def split_landed(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(landings, sheet rows) of a micro-batch of landed records. Every
    record names its landing, so rows need not come with its own record."""
    manifest = batch.select(*MANIFEST_COLUMNS).dropDuplicates(["batch_id"])
    rows = batch.where(F.col("cells").isNotNull()).select("batch_id", "sheet_row", "cells")
    return manifest, rows


def _merge_into(store: ChunkStore, build, checkpoint: str):
    def merge(batch: DataFrame, epoch_id: int) -> None:
        # Reading the delivered files again costs less than keeping all cells in memory.
        manifest, rows = split_landed(batch)
        store.apply(manifest, rows, build, name=f"{checkpoint} {epoch_id}")

    return merge


def _run(stream: DataFrame, merge, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def stream_account_history(
    spark: SparkSession,
    source: str,
    store_path: str,
    checkpoint: str,
    static: BudgetTables,
    refresh: Refresh = Refresh(),
    available_now: bool = True,
):
    """Merge landings streaming in from ``source`` into the history store
    at ``store_path``. With ``available_now`` the call processes what has
    arrived and returns; otherwise it returns the running query."""
    store = history_store(spark, store_path)
    merge = _merge_into(store, history_builder(static, refresh), checkpoint)
    return _run(read_landed_stream(spark, source), merge, checkpoint, available_now)


def current_release_builder(static: BudgetTables, refresh: Refresh):
    """History payload restricted to the target release; the flags still
    cover every release, since the table-wide test looks at all of them."""
    inner = history_builder(static, refresh)

    def build(rows: DataFrame):
        payload, flags = inner(rows)
        return payload.where(F.col("base_year") == F.lit(refresh.target_year)), flags

    return build


def stream_current_accounts_upsert(
    spark: SparkSession,
    source: str,
    store_path: str,
    checkpoint: str,
    static: BudgetTables,
    refresh: Refresh = Refresh(),
    available_now: bool = True,
):
    """Keep a published current-release table up to date by merging each
    arriving landing into it."""
    store = history_store(spark, store_path)
    merge = _merge_into(store, current_release_builder(static, refresh), checkpoint)
    return _run(read_landed_stream(spark, source), merge, checkpoint, available_now)


def published_history(spark: SparkSession, store_path: str, static: BudgetTables, refresh: Refresh = Refresh()) -> DataFrame:
    return stored_history(spark, store_path, static, refresh)


def published_current_accounts(
    spark: SparkSession, store_path: str, static: BudgetTables, refresh: Refresh = Refresh()
) -> DataFrame:
    return current_accounts(stored_history(spark, store_path, static, refresh), refresh)


def published_defense_topline(
    spark: SparkSession, store_path: str, static: BudgetTables, refresh: Refresh = Refresh()
) -> DataFrame:
    """Defense totals per release and year over the stored history: a
    re-landing's rows replaced its predecessor's in the store, so its
    contribution replaces theirs."""
    return defense_topline_by_release(defense_compilation(stored_history(spark, store_path, static, refresh)))


def landing_monitor(spark: SparkSession, store_path: str) -> DataFrame:
    """Running load statistics per sheet file from the store's landing log
    and manifest: landings, chunks, current and superseded rows and the
    latest landing time."""
    store = history_store(spark, store_path)
    current = store.manifest().select("batch_id", F.lit(True).alias("is_current"))
    log = store.landings().join(current, "batch_id", "left")
    is_current = F.coalesce(F.col("is_current"), F.lit(False))
    return log.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("landings"),
        F.count_distinct("chunk").alias("chunks"),
        F.sum(F.when(is_current, F.col("rows")).otherwise(0)).cast("bigint").alias("current_rows"),
        F.sum(F.when(~is_current, F.col("rows")).otherwise(0)).cast("bigint").alias("superseded_rows"),
        F.max("landed_at").alias("last_landed_at"),
    )


# Late landings ------------------------------------------------------------

def late_landings(landings: DataFrame) -> DataFrame:
    """Landings that arrive after a newer release of the same budget type has
    already landed, with the newest such release. Only the first landing of
    every release matters for that, a table of a few rows per budget type."""
    tagged = landings.select(
        "batch_id",
        "source_file",
        release_year("source_file").alias("base_year"),
        release_budget_type("source_file").alias("budget_type"),
        "landed_at",
    ).where(F.col("base_year").isNotNull() & F.col("budget_type").isNotNull())
    first = tagged.groupBy("budget_type", F.col("base_year").alias("release")).agg(F.min("landed_at").alias("first_landed"))
    releases = first.groupBy("budget_type").agg(F.collect_list(F.struct("release", "first_landed")).alias("releases"))
    newer = F.filter("releases", lambda r: (r["first_landed"] < F.col("landed_at")) & (r["release"] > F.col("base_year")))
    seen = F.array_max(F.transform(newer, lambda r: r["release"]))
    return (
        tagged.join(F.broadcast(releases), "budget_type")  # one row per budget type
        .select("batch_id", "source_file", "base_year", "budget_type", "landed_at", seen.alias("newest_release_seen"))
        .where(F.col("newest_release_seen").isNotNull())
    )


def stream_late_landings(spark: SparkSession, source: str, sink: str, checkpoint: str) -> DataFrame:
    """Append the landings that have arrived in ``source`` to the Parquet
    table ``sink`` (the file sink commits each micro-batch exactly once) and
    return the late ones among all that it holds."""
    landed = read_landed_stream(spark, source).where(F.col("cells").isNull() & F.col("sheet_row").isNull())
    query = (
        landed.select(*MANIFEST_COLUMNS)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return late_landings(spark.read.parquet(sink).dropDuplicates(["batch_id"]))
