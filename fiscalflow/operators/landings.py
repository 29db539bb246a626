"""Landing manifest: release tags and the resolution of re-landed chunks.

A file arrives as one or more chunks; a chunk can land again later with
corrected cells. The newest landing of a chunk (latest ``landed_at``, ties
broken by the larger ``batch_id``) is current and replaces all earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fiscalflow.functions.text import release_budget_type, release_year

CHUNK_KEY = ("source_file", "chunk")


def tag_release(load_batches: DataFrame) -> DataFrame:
    """(batch_id, source_file, base_year, budget_type) for every landing;
    tags are null when the file name does not follow the release rule."""
    return load_batches.select(
        "batch_id",
        "source_file",
        release_year("source_file").alias("base_year"),
        release_budget_type("source_file").alias("budget_type"),
    )


def _landing_order() -> F.Column:
    return F.struct("landed_at", "batch_id")


def current_landings(load_batches: DataFrame) -> DataFrame:
    """One row per (source_file, chunk): its current landing's batch_id,
    landed_at and the release tags of the file.

    ``max_by`` is an ordinary aggregate, so each task pre-aggregates its
    share of the manifest before the (small) shuffle on the chunk key."""
    newest = load_batches.groupBy(*CHUNK_KEY).agg(
        F.max_by("batch_id", _landing_order()).alias("batch_id"),
        F.max("landed_at").alias("landed_at"),
    )
    return newest.select(
        "batch_id",
        "source_file",
        "chunk",
        "landed_at",
        release_year("source_file").alias("base_year"),
        release_budget_type("source_file").alias("budget_type"),
    )


def current_sheet_rows(account_sheets: DataFrame, load_batches: DataFrame) -> DataFrame:
    """Rows of current landings only, with their file and chunk:
    (batch_id, sheet_row, source_file, chunk, cells). Rows of superseded
    landings and rows without a manifest entry are left out; repeats stay.

    The current-landing set is one short row per file chunk of some hundred
    sheet rows; it is broadcast, so the large sheet table is filtered without
    a shuffle."""
    current = current_landings(load_batches).select("batch_id", "source_file", "chunk")
    return account_sheets.join(F.broadcast(current), "batch_id").select(
        "batch_id", "sheet_row", "source_file", "chunk", "cells"
    )


def tagged_current_rows(account_sheets: DataFrame, load_batches: DataFrame) -> DataFrame:
    """Current sheet rows with release tags:
    (batch_id, sheet_row, source_file, chunk, base_year, budget_type, cells)."""
    current = current_landings(load_batches).select("batch_id", "source_file", "chunk", "base_year", "budget_type")
    return account_sheets.join(F.broadcast(current), "batch_id").select(
        "batch_id", "sheet_row", "source_file", "chunk", "base_year", "budget_type", "cells"
    )


def landing_delay(load_batches: DataFrame) -> DataFrame:
    """Landings that came after their release's first one, of either budget
    type, with the days between the two. The first landings are one row per
    release."""
    tagged = load_batches.select(
        "batch_id", release_year("source_file").alias("base_year"), release_budget_type("source_file").alias("budget_type"),
        "source_file", "chunk", "landed_at",
    )
    first = tagged.groupBy("base_year").agg(F.min("landed_at").alias("first_landed_at"))
    days = (F.unix_micros("landed_at") - F.unix_micros("first_landed_at")) / F.lit(86_400_000_000)
    return tagged.join(first, "base_year").where("landed_at > first_landed_at").select(
        "batch_id", "base_year", "budget_type", "source_file", "chunk", "first_landed_at", "landed_at", days.alias("days")
    )


def landing_history(load_batches: DataFrame) -> DataFrame:
    """Every landing numbered within its file chunk by landing order, with
    the chunk's landing count and whether it is the current one. The window
    partitions by chunk, so each partition holds the few landings of one
    chunk."""
    chunk = Window.partitionBy(*CHUNK_KEY)
    ordered = chunk.orderBy("landed_at", "batch_id")
    numbered = load_batches.select(
        "batch_id",
        "source_file",
        "chunk",
        "landed_at",
        F.row_number().over(ordered).cast("int").alias("landing_no"),
        F.count(F.lit(1)).over(chunk).cast("int").alias("landings"),
    )
    return numbered.withColumn("current", F.col("landing_no") == F.col("landings"))


def landing_row_count_check(account_sheets: DataFrame, load_batches: DataFrame) -> DataFrame:
    """Delivered row count of every landing against the count its sender
    declared, and whether the landing is current."""
    delivered = account_sheets.groupBy("batch_id").agg(F.count(F.lit(1)).alias("actual_rows"))
    current = current_landings(load_batches).select("batch_id", F.lit(True).alias("is_current"))
    out = (
        load_batches.join(delivered, "batch_id", "left")
        .join(current, "batch_id", "left")
        .select(
            "batch_id",
            "source_file",
            "chunk",
            "declared_rows",
            F.coalesce("actual_rows", F.lit(0)).cast("bigint").alias("actual_rows"),
            F.coalesce("is_current", F.lit(False)).alias("current"),
        )
    )
    return out.select(
        "batch_id",
        "source_file",
        "chunk",
        "declared_rows",
        "actual_rows",
        (F.col("declared_rows") == F.col("actual_rows")).alias("matches"),
        "current",
    )


def duplicate_sheet_rows(current_rows: DataFrame) -> DataFrame:
    """(batch_id, sheet_row) pairs delivered more than once in a current
    landing, with their number of copies and whether all copies carry equal
    cells. Arrays are totally ordered, so the copies are equal exactly when
    the smallest and largest are (null elements compare equal)."""
    keys = ["batch_id", "sheet_row"]
    repeated = current_rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    # Only the repeated rows' cells are compared; those of all others stay out of the shuffle.
    grouped = current_rows.join(repeated, keys).groupBy(*keys, "copies").agg(F.min("cells").alias("lo"), F.max("cells").alias("hi"))
    return grouped.select(
        "batch_id",
        "sheet_row",
        "copies",
        F.col("lo").eqNullSafe(F.col("hi")).alias("identical"),
    )
