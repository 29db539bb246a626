"""Sheet headers: clean column names and per-file layouts.

Every release prints its own header row, with its own spelling of the
descriptor columns and its own span of fiscal years. Instead of reading each
layout into a separate DataFrame and unioning them (a plan that grows with
the number of files), the headers are folded into one small layout row per
file: where each descriptor sits and which positions hold which fiscal year.
That table is broadcast to the tasks that read the sheet rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalflow.functions.text import clean_name_base, parse_year_header, release_budget_type, release_year

# Descriptor columns of an account sheet, in output order.
DESCRIPTORS = (
    "agency_code",
    "agency_name",
    "bureau_code",
    "bureau_name",
    "account_code",
    "account_name",
    "treasury_agency_code",
    "subfunction_code",
    "subfunction_title",
    "bea_category",
    "grant_non_grant_split",
    "on_or_off_budget",
)


def clean_header_names(sheet_headers: DataFrame) -> DataFrame:
    """(source_file, col_no, header, clean_name): headers as lower snake-case
    names. A name already taken by a lower column of the same file gets the
    first of '_2', '_3' and so on that makes it a new one. The columns of one
    file are named together; a sheet has at most some hundred."""
    column = F.struct("col_no", "header", clean_name_base("header").alias("base"))
    files = sheet_headers.groupBy("source_file").agg(F.sort_array(F.collect_list(column)).alias("columns"))
    named = F.expr(
        """aggregate(columns, cast(array() as array<string>), (taken, c) -> concat(taken, array(
            if(array_contains(taken, c.base),
               filter(transform(sequence(2, size(taken) + 2), i -> concat(c.base, '_', i)), name -> not array_contains(taken, name))[0],
               c.base))))"""
    )
    return files.select("source_file", F.explode(F.arrays_zip("columns", named.alias("names"))).alias("c")).select(
        "source_file", "c.columns.col_no", "c.columns.header", F.col("c.names").alias("clean_name")
    )


def file_layouts(sheet_headers: DataFrame) -> DataFrame:
    """One row per sheet file:

    - ``positions``: map from clean column name to its 1-based position;
    - ``years``: array of (fy, pos) for headers made of exactly four digits,
      in column order;
    - ``columns``: number of header columns.
    """
    named = clean_header_names(sheet_headers).withColumn("fy", parse_year_header("header"))
    return named.groupBy("source_file").agg(
        F.map_from_entries(F.collect_list(F.struct("clean_name", "col_no"))).alias("positions"),
        F.sort_array(
            F.collect_list(F.when(F.col("fy").isNotNull(), F.struct(F.col("col_no").alias("pos"), "fy")))
        ).alias("years_by_pos"),
        F.max("col_no").alias("columns"),
    ).select(
        "source_file",
        "positions",
        F.transform("years_by_pos", lambda y: F.struct(y["fy"].alias("fy"), y["pos"].alias("pos"))).alias("years"),
        "columns",
    )


def other_descriptors(sheet_headers: DataFrame) -> DataFrame:
    """(clean_name) of the columns that are neither known descriptors nor amounts
    of a year or the transition quarter, each once."""
    named = clean_header_names(sheet_headers).where(parse_year_header("header").isNull())
    return named.where(~F.col("clean_name").isin("tq", "", *DESCRIPTORS)).select("clean_name").distinct()


def header_drift_by_release(sheet_headers: DataFrame) -> DataFrame:
    """How each file's layout differs: year span and count, whether it
    carries the transition quarter, and its other columns in order."""
    named = clean_header_names(sheet_headers).withColumn("fy", parse_year_header("header"))
    other = F.when(F.col("fy").isNull() & (F.col("header") != "TQ"), F.struct("col_no", "clean_name"))
    agg = named.groupBy("source_file").agg(
        F.min("fy").alias("first_fy"),
        F.max("fy").alias("last_fy"),
        F.count("fy").cast("int").alias("year_columns"),
        F.max(F.col("header") == "TQ").alias("has_tq"),
        F.sort_array(F.collect_list(other)).alias("others"),
    )
    return agg.select(
        "source_file",
        release_year("source_file").alias("base_year"),
        release_budget_type("source_file").alias("budget_type"),
        "first_fy",
        "last_fy",
        "year_columns",
        F.coalesce("has_tq", F.lit(False)).alias("has_tq"),
        F.transform("others", lambda o: o["clean_name"]).alias("descriptors"),
    )
