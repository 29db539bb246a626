"""The account history from the delivered files alone.

A folder holds the account sheets of all releases, as workbooks or CSV editions,
in any number of parts, the price tables as workbooks, and the function lookup as
a CSV file. The cells of all account files are read into one table, where the
header of each file says what its cells are, so releases with other columns need
no plan of their own. The table is stored once: the label that depends on all
rows and the history itself both read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalflow.functions.text import release_budget_type, release_year
from fiscalflow.operators.cells import wide_from_rows
from fiscalflow.operators.headers import other_descriptors
from fiscalflow.operators.prices import deflator_history
from fiscalflow.plans.history import Refresh, any_discretionary, finish_history, local_history, release_indices
from fiscalflow.session import work_folder
from fiscalflow.sources.text_csv import read_csv_cells, read_text_csv, trimmed
from fiscalflow.sources.workbooks import read_workbooks

ACCOUNT_FILES = "BUDGET-*"
PRICE_FILES = "*_tbl.10.1*.xlsx"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared work folder."""
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def workbook_cells(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """(source_file, sheet_row, cells) of workbooks, cells trimmed."""
    return read_workbooks(spark, folder, pattern).withColumn("cells", F.transform("cells", trimmed))


def account_cells(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The rows (source_file, cells) and headers (source_file, col_no, header) of
    all account files. The first row of a workbook that is not blank is its
    header."""
    rows, headers = read_csv_cells(spark, folder, f"{ACCOUNT_FILES}.csv")
    sheets = stored(workbook_cells(spark, folder, f"{ACCOUNT_FILES}.xlsx"), "workbook-cells")
    first = F.min(F.when(F.size("cells") > 0, F.struct("sheet_row", "cells"))).alias("first")
    tops = sheets.groupBy("source_file").agg(first).select("source_file", F.col("first.sheet_row").alias("top"), F.col("first.cells").alias("header"))
    below = sheets.join(F.broadcast(tops.select("source_file", "top")), "source_file").where("sheet_row > top").select("source_file", "cells")
    named = tops.select("source_file", F.posexplode("header").alias("pos", "header")).select("source_file", (F.col("pos") + 1).alias("col_no"), "header")
    return stored(rows.unionByName(below), "account-cells"), stored(headers.unionByName(named).where("header IS NOT NULL"), "account-headers")


def shared_layouts(headers: DataFrame) -> DataFrame:
    """(source_file, layout, base_year, budget_type): for every file, the first
    one that has the same header, and the file's release."""
    names = headers.groupBy("source_file").agg(F.sort_array(F.collect_list(F.struct("col_no", "header"))).alias("names"))
    first = names.groupBy("names").agg(F.min("source_file").alias("layout"))
    return names.join(first, "names").select(
        "source_file", "layout", release_year("source_file").alias("base_year"), release_budget_type("source_file").alias("budget_type")
    )


def history_from_files(spark: SparkSession, folder: str, index_base_map: DataFrame, lookup: str = "Budget_Functions.csv", refresh: Refresh = Refresh()) -> DataFrame:
    """The account history (see ``history.account_history``) of the files in
    ``folder``, with the function lookup in the file named ``lookup``.

    White space around headers and cells does not count. Columns that no earlier
    release had follow at the end, in the order of their names, and are null for
    the releases without them. Every file must have a name of its own."""
    rows, headers = account_cells(spark, folder)
    more = tuple(sorted(r["clean_name"] for r in other_descriptors(headers).collect()))
    # Thousands of files share a few dozen headers, so rows are placed by those.
    files = stored(shared_layouts(headers), "account-layouts")
    tagged = rows.join(F.broadcast(files), "source_file").drop("source_file").withColumnRenamed("layout", "source_file")
    headers = headers.join(files.select(F.col("layout").alias("source_file")), "source_file", "left_semi")
    wide = wide_from_rows(tagged, headers, more=more).where(F.col("budget_type") == refresh.budget_type)
    functions = read_text_csv(spark, [f"{folder.rstrip('/')}/{lookup}"], clean_names=True, file_column=None)
    prices = stored(workbook_cells(spark, folder, PRICE_FILES), "price-cells")
    local = local_history(wide, functions, keep=more)
    return finish_history(local, any_discretionary(wide), release_indices(deflator_history(prices, index_base_map), refresh), refresh, keep=more)
