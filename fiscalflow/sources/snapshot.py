"""Dated CSV snapshots of result tables.

A snapshot is written as a folder of CSV part files named
``{name}_Updated.{YYYY-MM-DD}.{HHMM}.csv`` (one part per task, so no single
task or the driver ever holds the whole table). It is first written under a
hidden name and renamed when complete: a stopped run never leaves a partial
snapshot under the final name, and readers skip hidden folders. A snapshot of the
same minute that is there already gives way to the new one. It is not deleted but
hidden, as are the remains of a run whose process was killed.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def snapshot_name(name: str, now: _dt.datetime | None = None) -> str:
    """``{name}_Updated.{YYYY-MM-DD}.{HHMM}.csv`` in local time."""
    now = now or _dt.datetime.now()
    return f"{name}_Updated.{now:%Y-%m-%d}.{now:%H%M}.csv"


def _fs(spark, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def write_snapshot(df: DataFrame, folder: str, name: str, now: _dt.datetime | None = None, compression: str = "none") -> str:
    """Write ``df`` with a header row, nulls as NA and quotes doubled, and
    return the final path, which then holds the rows of ``df`` whatever was there
    before. Spaces at the ends of a text are kept. If writing fails, nothing new
    stays in ``folder``. With a ``compression`` such as gzip the part files are
    compressed, which Spark's CSV reader undoes."""
    spark = df.sparkSession
    final = f"{folder.rstrip('/')}/{snapshot_name(name, now)}"
    run = uuid.uuid4().hex
    fs, final_path = _fs(spark, final)
    _, staging = _fs(spark, f"{folder.rstrip('/')}/_{run}.inprogress")
    try:
        (
            df.write.option("header", True)
            .option("nullValue", "NA")
            .option("emptyValue", "")
            .option("compression", compression)
            .option("quote", '"')
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .mode("errorifexists")
            .csv(staging.toString())
        )
        if fs.exists(final_path):
            _, replaced = _fs(spark, f"{folder.rstrip('/')}/_{run}.replaced")
            fs.rename(final_path, replaced)
        if not fs.rename(staging, final_path):
            raise OSError(f"could not move the snapshot to {final}")
    except BaseException:
        fs.delete(staging, True)
        raise
    return final


def write_counted(df: DataFrame, folder: str, name: str, now: _dt.datetime | None = None) -> tuple[str, int]:
    """Write a snapshot and return its path and how many rows were written."""
    written = Observation()
    path = write_snapshot(df.observe(written, F.count(F.lit(1)).alias("rows")), folder, name, now)
    return path, written.get["rows"]


def write_counted_by(df: DataFrame, column: str, values: list, folder: str, name: str, now: _dt.datetime | None = None) -> tuple[str, list[tuple]]:
    """Write a compressed snapshot and return its path and, for each of the few
    ``values`` of ``column`` that it has, how many rows were written. They are
    counted while they are written, so ``df`` is computed once and kept nowhere else."""
    written = Observation()
    counts = [F.count_if(F.col(column).eqNullSafe(F.lit(v))).alias(f"rows_{i}") for i, v in enumerate(values)]
    path = write_snapshot(df.observe(written, F.count(F.lit(1)).alias("rows"), *counts), folder, name, now, "gzip")
    found = written.get
    return path, [(v, found[f"rows_{i}"]) for i, v in enumerate(values) if found[f"rows_{i}"]]
