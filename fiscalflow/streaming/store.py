"""An append-only, chunk-versioned store of what each current landing
contributes.

Landed file chunks can land again with corrected cells; the newest landing
of a chunk replaces all earlier ones. Every run writes what it changed into
folders of its own (``run_id=...``) and records, per changed chunk, a
pointer to the run holding the chunk's current content. Nothing is ever
overwritten or deleted: a reader follows the newest committed pointer of
each chunk, and the join on partition columns lets Spark prune folders with
superseded content only before reading (dynamic partition pruning). Releases and
chunks that did not change are never rewritten.

Layout under ``path`` (one sub-folder per run in each):

- ``payload/run_id=R/source_file=F/``: rows of the chunks run R changed. The
  chunks of a file lie together, as a folder for each would soon be tens of
  thousands;
- ``manifest/run_id=R/``: per changed chunk, its current landing (batch_id,
  landed_at), release tags, and whether any of its rows is discretionary
  (the input of the table-wide security test);
- ``landings/run_id=R/``: every landing run R applied, with its delivered
  row count, for load monitoring;
- ``runs/run_id=R/``: the commit record of run R with its name and the
  high-water mark of applied landings, written last.

The rows of one landing may come in several runs: each run adds a part, and
readers take all parts of a chunk's current landing together. A named run is
applied once, so a stream that repeats a micro-batch adds nothing.

A run that stops before its commit record is ignored by readers; the next
run starts from the last committed high-water mark and writes new folders,
so no row is lost or doubled. A lost executor only recomputes: the inputs a
run reads do not change while it runs.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fiscalflow.functions.text import release_budget_type, release_year

PARTITION = ["source_file", "chunk"]

_RUN = T.StructField("run_id", T.StringType())

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("base_year", T.IntegerType()),
        T.StructField("budget_type", T.StringType()),
        T.StructField("any_discretionary", T.BooleanType()),
        T.StructField("payload_rows", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("chunk", T.IntegerType()),
    ]
)

LANDINGS_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("rows", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("chunk", T.IntegerType()),
    ]
)

RUNS_SCHEMA = T.StructType(
    [
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("name", T.StringType()),
    ]
)

# A payload builder turns (rows of changed chunks with their landing) into
# (payload rows, per-chunk discretionary flags). Rows carry batch_id,
# sheet_row, cells, source_file, chunk, landed_at, base_year, budget_type.
PayloadBuilder = Callable[[DataFrame], tuple[DataFrame, DataFrame]]


def _with_run(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [_RUN])


class ChunkStore:
    """Store of current-landing content per file chunk (see module doc)."""

    def __init__(self, spark: SparkSession, path: str, payload_schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.payload_schema = payload_schema

    # -- locations ---------------------------------------------------------
    def _p(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _exists(self, name: str) -> bool:
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(self._p(name))
        fs = p.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return fs.exists(p)

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        """All run folders of one table, with run_id from the folder name."""
        full = _with_run(schema)
        if not self._exists(name):
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).option("basePath", self._p(name)).parquet(self._p(name))

    def _write(self, df: DataFrame, name: str, run_id: str, partition: list[str] | None = None) -> None:
        """Write into a new folder of this run; never replaces anything."""
        writer = df.write.mode("errorifexists")
        if partition:
            writer = writer.partitionBy(*partition)
        writer.parquet(f"{self._p(name)}/run_id={run_id}")

    # -- views -------------------------------------------------------------
    def committed_runs(self) -> DataFrame:
        return self._read("runs", RUNS_SCHEMA)

    def _committed(self, df: DataFrame) -> DataFrame:
        runs = self.committed_runs().select("run_id")
        return df.join(runs, "run_id")

    def parts(self) -> DataFrame:
        """The parts of every chunk's current landing, one row for each run
        that brought some of its rows."""
        parts = self._committed(self._read("manifest", MANIFEST_SCHEMA))
        newest = parts.groupBy(*PARTITION).agg(F.max(F.struct("landed_at", "batch_id")).alias("newest"))
        return parts.join(newest, PARTITION).where(F.col("batch_id") == F.col("newest.batch_id")).drop("newest")

    def manifest(self) -> DataFrame:
        """One row per chunk: its current landing as of the last committed
        run."""
        landing = ["batch_id", "landed_at", "base_year", "budget_type", *PARTITION]
        return self.parts().groupBy(*landing).agg(
            F.max("any_discretionary").alias("any_discretionary"), F.sum("payload_rows").alias("payload_rows")
        )

    def payload(self) -> DataFrame:
        """Stored rows of all current landings. Only parts with stored rows
        are followed; the join on the partition columns lets dynamic partition
        pruning skip the folders of superseded content. Parts are one short row
        per chunk and run and are broadcast, so the stored rows stay in place."""
        pointers = self.parts().where(F.col("payload_rows") > 0).select("run_id", *PARTITION)
        rows = self._read("payload", self._payload_full())
        return rows.join(F.broadcast(pointers), ["run_id", *PARTITION]).drop("run_id")

    def _payload_full(self) -> T.StructType:
        return T.StructType(
            list(self.payload_schema.fields)
            + [T.StructField("source_file", T.StringType()), T.StructField("chunk", T.IntegerType())]
        )

    def landings(self) -> DataFrame:
        """Every applied landing once, with its delivered row count."""
        log = self._committed(self._read("landings", LANDINGS_SCHEMA))
        return log.groupBy("batch_id", "landed_at", *PARTITION).agg(F.sum("rows").alias("rows"))

    def high_water_mark(self) -> tuple | None:
        """(landed_at, batch_id) of the newest landing applied by a
        committed run, or None before the first run."""
        row = self.committed_runs().agg(F.max(F.struct("landed_at", "batch_id")).alias("m")).first()
        return None if row is None or row["m"] is None else (row["m"]["landed_at"], row["m"]["batch_id"])

    # -- updates -----------------------------------------------------------
    def apply(self, manifest_rows: DataFrame, sheet_rows: DataFrame, build: PayloadBuilder, name: str | None = None) -> int:
        """Apply landings (manifest rows: batch_id, source_file, chunk,
        landed_at) and their sheet rows (batch_id, sheet_row, cells) as one
        run. Rows of a landing that is current already are added to it. A run
        whose ``name`` was committed before changes nothing. Returns the number
        of chunks that got rows or a newer landing."""
        if name is not None and self.committed_runs().where(F.col("name") == name).limit(1).count():
            return 0
        run_id = uuid.uuid4().hex
        # What this run writes stays invisible to readers until its commit
        # record exists, so every DataFrame below recomputes to the same
        # rows; persisting them only saves work.
        incoming = (
            manifest_rows.select("batch_id", "source_file", "chunk", "landed_at").dropDuplicates(["batch_id"]).persist()
        )
        span = incoming.agg(F.min("batch_id").alias("low"), F.max("batch_id").alias("high"), F.max(F.struct("landed_at", "batch_id")).alias("mark")).first()
        if span["low"] is None:
            incoming.unpersist()
            return 0
        # Literal bounds reach the Parquet reader, which skips row groups
        # without new landings; the join below is the exact filter.
        rows = sheet_rows.where(F.col("batch_id").between(span["low"], span["high"])).select("batch_id", "sheet_row", "cells")
        known = self.manifest().select(*PARTITION, F.struct("landed_at", "batch_id").alias("known"))
        newest = incoming.groupBy(*PARTITION).agg(F.max(F.struct("landed_at", "batch_id")).alias("newest"))
        changed = (
            newest.join(known, PARTITION, "left")
            .where(F.col("known").isNull() | (F.col("newest") >= F.col("known")))
            .select(
                "newest.batch_id",
                *PARTITION,
                "newest.landed_at",
                release_year("source_file").alias("base_year"),
                release_budget_type("source_file").alias("budget_type"),
            )
            .persist()
        )
        n_changed = changed.count()
        if n_changed:
            payload, flags = build(rows.join(changed, "batch_id"))
            stored = payload.select(*[F.col(f.name) for f in self.payload_schema.fields], *PARTITION)
            # Rows of a file are brought together first, so that a run writes
            # few files for each; a large one is split by its size.
            self._write(stored.hint("rebalance", "source_file"), "payload", run_id, ["source_file"])
            # Rows per chunk, counted on this run's own new folder.
            written = (
                self.spark.read.schema(_with_run(self._payload_full()))
                .option("basePath", self._p("payload"))
                .parquet(f"{self._p('payload')}/run_id={run_id}")
                .groupBy(*PARTITION)
                .agg(F.count(F.lit(1)).alias("payload_rows"))
            )
            pointers = (
                changed.join(flags, PARTITION, "left")
                .join(written, PARTITION, "left")
                .select(
                    "batch_id",
                    "landed_at",
                    "base_year",
                    "budget_type",
                    F.coalesce("any_discretionary", F.lit(False)).alias("any_discretionary"),
                    F.coalesce("payload_rows", F.lit(0)).cast("bigint").alias("payload_rows"),
                    *PARTITION,
                )
            )
            self._write(pointers, "manifest", run_id)
        counts = rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))
        log = incoming.join(counts, "batch_id", "left").select(
            "batch_id", "landed_at", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), *PARTITION
        )
        self._write(log, "landings", run_id)
        commit = self.spark.createDataFrame([(*span["mark"], name)], RUNS_SCHEMA)
        self._write(commit.coalesce(1), "runs", run_id)
        incoming.unpersist()
        changed.unpersist()
        return n_changed
