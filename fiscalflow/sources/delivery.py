"""Sheets written as the files that senders deliver: one workbook or CSV file
per sheet, or several for a large one.

Tasks write through Arrow's file systems, so the folder may lie in any store that
those reach. A file appears under its name only when it is complete, and a task
that is repeated writes the same file again.
"""

from __future__ import annotations

import csv
import io
import uuid

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalflow.sources.workbooks import write_xlsx

ROWS_PER_FILE = 10_000


def put_file(folder: str, name: str, content: bytes) -> None:
    """Write a file in one step: readers skip it until it has its name."""
    files, base = FileSystem.from_uri(folder)
    files.create_dir(base, recursive=True)
    unfinished = f"{base}/_{name}.{uuid.uuid4().hex}"
    with files.open_output_stream(unfinished) as out:
        out.write(content)
    files.move(unfinished, f"{base}/{name}")


def csv_bytes(rows: list[list[str | None]]) -> bytes:
    out = io.StringIO()
    writer = csv.writer(out, lineterminator="\r\n")
    writer.writerows(rows)
    return out.getvalue().encode()


def write_sheets(sheets: DataFrame, folder: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Write ``sheets`` (file_name, header array<string>, sheet_row, cells
    array<string>) into ``folder`` and return the files (file_name, file_rows).

    Names ending in ``.csv`` become CSV files, all others workbooks. The rows of a
    sheet are dealt by their numbers to files of at most ``rows_per_file``
    numbers, ``{name}.xlsx``, ``{name}.part1.xlsx`` and so on, each with the header. Without a
    header, rows keep their numbers in a workbook, blank ones between them
    included. Rows with one number stay side by side."""

    def write(group: pa.Table) -> pa.Table:
        stem, _, kind = group["file_name"][0].as_py().rpartition(".")
        header = group["header"][0].as_py()
        rows = [] if header is None else [header]
        # The header, which is the same in every row, is left out of the conversion.
        numbered = group.select(["sheet_row", "cells"]).to_pandas()
        for number, cells in numbered.sort_values("sheet_row", kind="stable").itertuples(index=False):
            if header is None:
                rows.extend([] for _ in range(number - 1 - len(rows)))
            rows.append(list(cells))
        kind = "csv" if kind == "csv" else "xlsx"
        part = group["part"][0].as_py()
        name = f"{stem}.part{part}.{kind}" if part else f"{stem}.{kind}"
        put_file(folder, name, csv_bytes(rows) if kind == "csv" else write_xlsx(rows))
        return pa.table({"file_name": [name], "file_rows": [group.num_rows]})

    parts = sheets.withColumn("part", F.floor((F.col("sheet_row") - 1) / rows_per_file))
    return parts.groupBy("file_name", "part").applyInArrow(write, "file_name string, file_rows long")
