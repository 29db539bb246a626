"""From landed sheet rows to one row per sheet row and fiscal year.

Each landed row carries its cells as an array in the column order of its
own file. The file's layout (see ``headers.file_layouts``) is broadcast and
joined by file name; descriptors are then picked by position and the year
cells are turned into rows with ``inline(transform(...))``. Everything runs
in the JVM inside the scan's stage: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalflow.functions.text import pad_code, parse_amount_dollars
from fiscalflow.operators.headers import DESCRIPTORS, file_layouts
from fiscalflow.operators.landings import tagged_current_rows

ACCOUNT_YEAR_CELL_COLUMNS = (
    "base_year",
    "budget_type",
    *DESCRIPTORS,
    "fy",
    "amount",
)


def cell_at(cells: F.Column | str, position: F.Column) -> F.Column:
    """Cell at a 1-based position; null when the position is null or past
    the row's end (spreadsheet rows drop trailing empty cells)."""
    cells = F.col(cells) if isinstance(cells, str) else cells
    return F.try_element_at(cells, position)


def descriptor(name: str) -> F.Column:
    """Cell of the descriptor column ``name`` in the row's own layout."""
    return cell_at("cells", F.try_element_at(F.col("positions"), F.lit(name)))


def with_layout(rows: DataFrame, sheet_headers: DataFrame) -> DataFrame:
    """Attach each row's file layout (positions, years, columns). Files
    without a header row drop out: none of their cells can be placed.
    Layouts are one row per sheet file and are broadcast; a shuffle by file
    would put all rows of a file into one task."""
    layouts = file_layouts(sheet_headers)
    return rows.join(F.broadcast(layouts), "source_file")


def wide_from_rows(rows: DataFrame, sheet_headers: DataFrame, keep: tuple[str, ...] = (), more: tuple[str, ...] = ()) -> DataFrame:
    """Tagged sheet rows (source_file, base_year, budget_type, cells, ...)
    with the twelve descriptors and those named in ``more`` picked from their own
    layout (raw text, null where the file lacks the column), plus ``cells``,
    ``years`` (the file's (fy, pos) pairs) and ``columns``."""
    placed = with_layout(rows, sheet_headers)
    return placed.select(
        *keep,
        "source_file",
        "base_year",
        "budget_type",
        *[descriptor(name).alias(name) for name in (*DESCRIPTORS, *more)],
        "cells",
        "years",
        "columns",
    )


def wide_account_rows(account_sheets: DataFrame, load_batches: DataFrame, sheet_headers: DataFrame) -> DataFrame:
    """Current sheet rows of every landing, tagged and with descriptors
    picked (see ``wide_from_rows``); also batch_id, sheet_row and chunk."""
    rows = tagged_current_rows(account_sheets, load_batches)
    return wide_from_rows(rows, sheet_headers, keep=("batch_id", "sheet_row", "chunk"))


def year_amounts(more: tuple[str, ...] = ()) -> F.Column:
    """The nonzero amounts of a wide row in dollars, as an array of (fy, amount).
    What ``more`` names in the layout's years follows each amount."""
    amount = lambda y: parse_amount_dollars(cell_at("cells", y["pos"]))
    pairs = F.transform("years", lambda y: F.struct(y["fy"].alias("fy"), amount(y).alias("amount"), *[y[c].alias(c) for c in more]))
    return F.filter(pairs, lambda x: x["amount"] != 0)


def unpivot_years(wide: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per wide row and year column of its file: ``fy`` and the raw
    ``cell`` text (null past the row's end). Empty cells stay as rows."""
    pairs = F.transform(
        "years",
        lambda y: F.struct(y["fy"].alias("fy"), cell_at("cells", y["pos"]).alias("cell")),
    )
    return wide.select(*keep, "base_year", "budget_type", *DESCRIPTORS, F.inline(pairs))


def account_year_cells_from_wide(wide: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Unpivot wide rows and parse amounts to dollars; the subfunction code
    is padded to three characters, other descriptors keep their text."""
    long = unpivot_years(wide, keep)
    return long.select(
        *keep,
        "base_year",
        "budget_type",
        *[pad_code(name).alias(name) if name == "subfunction_code" else F.col(name) for name in DESCRIPTORS],
        "fy",
        parse_amount_dollars("cell").alias("amount"),
    )


def account_year_cells(account_sheets: DataFrame, load_batches: DataFrame, sheet_headers: DataFrame) -> DataFrame:
    """Current sheet rows reshaped to one row per sheet row and fiscal year
    (repeats included), amounts in dollars, zeros kept."""
    wide = wide_account_rows(account_sheets, load_batches, sheet_headers)
    return account_year_cells_from_wide(wide)


def unparseable_amount_cells(account_sheets: DataFrame, load_batches: DataFrame, sheet_headers: DataFrame) -> DataFrame:
    """Year cells with visible text but no number: the history silently
    counts them as zero. One row per (batch_id, sheet_row, fy)."""
    from fiscalflow.functions.text import has_number, is_blank

    wide = wide_account_rows(account_sheets, load_batches, sheet_headers)
    long = unpivot_years(wide, keep=("batch_id", "sheet_row", "source_file"))
    bad = long.where(~is_blank("cell") & ~has_number("cell"))
    return bad.select("batch_id", "sheet_row", "source_file", "fy", F.col("cell").alias("cell_text")).dropDuplicates(
        ["batch_id", "sheet_row", "fy"]
    )
