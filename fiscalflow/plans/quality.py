"""Load-quality reports over the landed sheets: rejected rows, empty
descriptors, unpadded codes, unmatched subfunctions, renamed accounts and
control totals for reconciling loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalflow.functions.text import BUDGET_AUTHORITY, OUTLAYS, is_blank, parse_amount_dollars, release_budget_type, release_year
from fiscalflow.operators.cells import account_year_cells_from_wide, cell_at, wide_account_rows
from fiscalflow.operators.classify import budget_function_lookup
from fiscalflow.operators.headers import DESCRIPTORS, file_layouts
from fiscalflow.operators.landings import current_landings
from fiscalflow.sources.tables import BudgetTables

CODE_WIDTHS = {"agency_code": 3, "bureau_code": 2, "subfunction_code": 3}


def judged_rows(tables: BudgetTables) -> DataFrame:
    """Every landed row with its landing (null if the manifest has none),
    whether that is current, its file's year columns, and the first reason
    that ingestion has to reject it: no_manifest, bad_file_name, no_header,
    too_many_cells or no_account_code."""
    manifest = tables.load_batches.select("batch_id", "source_file")
    current = current_landings(tables.load_batches).select("batch_id", F.lit(True).alias("is_current"))
    manifest = manifest.join(current, "batch_id", "left")
    layouts = file_layouts(tables.sheet_headers).select(
        "source_file", "columns", "years", F.try_element_at(F.col("positions"), F.lit("account_code")).alias("account_pos")
    )
    placed = tables.account_sheets.join(manifest, "batch_id", "left").join(layouts, "source_file", "left")
    account = cell_at("cells", F.col("account_pos"))
    reason = (
        F.when(F.col("source_file").isNull(), "no_manifest")
        .when(release_year("source_file").isNull(), "bad_file_name")
        .when(F.col("columns").isNull(), "no_header")
        .when(F.size("cells") > F.col("columns"), "too_many_cells")
        .when(is_blank(account), "no_account_code")
    )
    return placed.select("batch_id", "sheet_row", "source_file", "is_current", "years", reason.alias("reason"), "cells")


def quarantine_account_rows(tables: BudgetTables) -> DataFrame:
    """Landed rows that ingestion rejects, with the first reason that applies
    (see ``judged_rows``). Rows of superseded landings are not candidates."""
    rows = judged_rows(tables).where(F.col("source_file").isNull() | F.col("is_current"))
    return rows.where(F.col("reason").isNotNull()).select("batch_id", "sheet_row", "reason", "cells")


def chunk_reconciliation(tables: BudgetTables) -> DataFrame:
    """Per file chunk, the rows that its current landing declares and
    delivers, and how many of these are quarantined, reach the history of
    their budget type, do both or neither. Rows without a manifest entry form
    one further row. Rows are counted per landing first, so the manifest joins
    those counts and not the rows."""
    rows = judged_rows(tables)
    rejected = F.col("reason").isNotNull()
    amounts = F.exists("years", lambda y: parse_amount_dollars(cell_at("cells", y["pos"])) != 0)
    used = F.coalesce(release_budget_type("source_file").isin(OUTLAYS, BUDGET_AUTHORITY) & amounts, F.lit(False))
    counts = {
        "quarantined_rows": rejected, "history_rows": used, "overlap_rows": rejected & used, "unused_rows": ~rejected & ~used,
    }
    landed = rows.groupBy("batch_id").agg(F.count("*").alias("rows"), *[F.count_if(test).alias(name) for name, test in counts.items()])
    current = current_landings(tables.load_batches).select("batch_id", F.lit(True).alias("is_current"))
    manifest = tables.load_batches.select("batch_id", "source_file", "chunk", "declared_rows", F.lit(True).alias("known"))
    both = manifest.join(current, "batch_id", "left").join(landed, "batch_id", "full")
    counted = F.col("known").isNull() | F.col("is_current")
    total = lambda name, test: F.coalesce(F.sum(F.when(test, F.col(name))), F.lit(0)).cast("long")
    return both.groupBy("source_file", "chunk", "known").agg(
        F.max(F.when(F.col("is_current"), F.col("batch_id"))).alias("batch_id"),
        F.max(F.when(F.col("is_current"), F.col("declared_rows"))).alias("declared_rows"),
        total("rows", counted).alias("delivered_rows"),
        total("rows", F.col("known") & F.col("is_current").isNull()).alias("superseded_rows"),
        *[total(name, counted).alias(name) for name in counts],
    ).drop("known")


def descriptor_null_report(wide: DataFrame) -> DataFrame:
    """Empty descriptor cells (null or only white space, including columns
    a release's files lack) per release, budget type and column. The twelve
    counts are aggregated side by side and unpivoted afterwards, so the
    shuffle carries one partial row per task and group."""
    counts = wide.groupBy("base_year", "budget_type").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(F.when(is_blank(d), 1)).alias(d) for d in DESCRIPTORS],
    )
    long = counts.unpivot(["base_year", "budget_type", "rows"], list(DESCRIPTORS), "column_name", "empty_cells")
    return long.select("base_year", "budget_type", "column_name", "rows", "empty_cells")


def code_padding_anomalies(tables: BudgetTables) -> DataFrame:
    """Code cells that arrive without their leading zeros, per file and
    code column (agency and subfunction codes need three characters, bureau
    codes two)."""
    from fiscalflow.operators.landings import current_sheet_rows

    rows = current_sheet_rows(tables.account_sheets, tables.load_batches)
    layouts = file_layouts(tables.sheet_headers).select("source_file", "positions")
    placed = rows.join(layouts, "source_file")
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.try_element_at(F.col("positions"), F.lit(name)).alias("pos"),
                F.lit(width).alias("width"),
            )
            for name, width in CODE_WIDTHS.items()
        ]
    )
    present = F.filter(entries, lambda e: e["pos"].isNotNull())
    cells = F.transform(
        present,
        lambda e: F.struct(
            e["column_name"].alias("column_name"),
            cell_at("cells", e["pos"]).alias("cell"),
            e["width"].alias("width"),
        ),
    )
    long = placed.select("source_file", F.inline(cells))
    return long.groupBy("source_file", "column_name").agg(
        F.count("cell").alias("cells"),
        F.count(F.when(F.length("cell") < F.col("width"), 1)).alias("short_cells"),
    )


def release_totals_by_type(tables: BudgetTables) -> DataFrame:
    """Control totals per budget type and release before zero rows are
    dropped: long rows, nonzero rows, contributing sheet rows and the sum.
    The totals of each sheet row are computed on its year cells in place
    (array functions, no unpivot), so the distinct count of contributing
    sheet rows runs on sheet rows rather than on the much longer cells."""
    wide = wide_account_rows(tables.account_sheets, tables.load_batches, tables.sheet_headers)
    amounts = F.transform("years", lambda y: parse_amount_dollars(cell_at("cells", y["pos"])))
    per_row = wide.select(
        "budget_type",
        "base_year",
        "batch_id",
        "sheet_row",
        F.size("years").alias("n"),
        F.size(F.filter(amounts, lambda a: a != 0)).alias("nonzero"),
        F.aggregate(amounts, F.lit(0.0), lambda acc, a: acc + a).alias("amount"),
    ).where(F.col("n") > 0)
    return per_row.groupBy("budget_type", "base_year").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum("nonzero").cast("bigint").alias("nonzero_rows"),
        F.count_distinct("batch_id", "sheet_row").alias("sheet_rows"),
        F.sum("amount").alias("amount"),
    )


def unmatched_subfunction_codes(tables: BudgetTables) -> DataFrame:
    """Subfunction codes with nonzero amounts that the function lookup
    cannot classify (a null code counts as unmatched)."""
    wide = wide_account_rows(tables.account_sheets, tables.load_batches, tables.sheet_headers)
    cells = account_year_cells_from_wide(wide).where(F.col("amount") != 0)
    known = budget_function_lookup(tables.budget_subfunctions).select("subfunction_code").distinct()
    unmatched = cells.join(known, "subfunction_code", "left_anti")
    return unmatched.groupBy("budget_type", "subfunction_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("base_year").alias("releases"),
        F.min("base_year").alias("first_release"),
        F.max("base_year").alias("last_release"),
        F.sum("amount").alias("amount"),
    )


def account_name_changes(tables: BudgetTables) -> DataFrame:
    """Accounts (agency, bureau, account code) that carry more than one
    distinct name across releases, lines and both budget types. The name
    sets are built by partial aggregation, so each task sends only its
    distinct names per account."""
    wide = wide_account_rows(tables.account_sheets, tables.load_batches, tables.sheet_headers)
    # Every wide row whose file has year columns reaches the long table.
    rows = wide.where(F.size("years") > 0)
    per = rows.groupBy("agency_code", "bureau_code", "account_code").agg(
        F.collect_set("account_name").alias("name_set"),
        F.min("base_year").alias("first_release"),
        F.max("base_year").alias("last_release"),
    )
    return per.where(F.size("name_set") > 1).select(
        "agency_code",
        "bureau_code",
        "account_code",
        F.size("name_set").cast("bigint").alias("name_count"),
        F.array_sort("name_set").alias("names"),
        "first_release",
        "last_release",
    )

