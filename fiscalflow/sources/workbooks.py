"""Spreadsheet workbooks (.xlsx) read as text cells.

Spark has no built-in spreadsheet source. Workbooks are listed and loaded
with the ``binaryFile`` source (paths can be filtered before any bytes are
read), and each workbook's first sheet is decoded inside a task with
``mapInArrow``: one workbook per record, Arrow batches back to the JVM. The
decoder is the standard library's zip and XML modules; the output is one row
per sheet row: (source_file, sheet_row, cells array<string>), the same shape
as the landed sheet tables.
"""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Iterator
from functools import cache
from xml.etree import ElementTree as ET

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "pr": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_CELL, _INLINE, _VALUE, _TEXT = (f"{{{_NS['m']}}}{tag}" for tag in ("c", "is", "v", "t"))

SCHEMA = "source_file string, sheet_row int, cells array<string>"


@cache
def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _text(node) -> str:
    """Concatenated text of a string item (plain or rich-text runs)."""
    if len(node) == 1 and node[0].tag == _TEXT:
        return node[0].text or ""
    return "".join(t.text or "" for t in node.iter(_TEXT))


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    first = wb.find("m:sheets/m:sheet", _NS)
    rid = first.get(f"{{{_NS['r']}}}id") if first is not None else None
    if rid and "xl/_rels/workbook.xml.rels" in z.namelist():
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        for rel in rels.findall("pr:Relationship", _NS):
            if rel.get("Id") == rid:
                target = rel.get("Target")
                return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    return "xl/worksheets/sheet1.xml"


def iter_first_sheet(content: bytes, max_columns: int | None = None) -> Iterator[tuple[int, list[str | None]]]:
    """(row number, cells) of the first sheet of an .xlsx workbook, parsed
    incrementally: each row is released as soon as it is read, so memory
    holds the shared strings and one row, not the whole sheet. Cells are
    text as displayed for strings and as stored for numbers; skipped cells
    are null and trailing empty cells are dropped. ``max_columns`` keeps
    only columns A up to that count."""
    m = _NS["m"]
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            for _, node in ET.iterparse(z.open("xl/sharedStrings.xml"), events=("end",)):
                if node.tag == f"{{{m}}}si":
                    shared.append(_text(node))
                    node.clear()
        sheet_path = _first_sheet_path(z)
        n = 0
        for _, row in ET.iterparse(z.open(sheet_path), events=("end",)):
            if row.tag != f"{{{m}}}row":
                continue
            n += 1
            yield (int(row.get("r")) if row.get("r") else n), _row_cells(row, shared, max_columns)
            row.clear()


def _row_cells(row, shared: list[str], max_columns: int | None) -> list[str | None]:
    values: dict[int, str | None] = {}
    next_col = 1
    for c in row:
        if c.tag != _CELL:
            continue
        ref = c.get("r")
        letters = ref.rstrip("0123456789") if ref else ""
        col = _column_index(letters) if letters else next_col
        next_col = col + 1
        if max_columns is not None and col > max_columns:
            continue
        kind = c.get("t")
        if kind == "inlineStr":
            node = c.find(_INLINE)
            value = _text(node) if node is not None else None
        else:
            v = c.find(_VALUE)
            value = v.text if v is not None else None
            if value is not None and kind == "s":
                value = shared[int(value)]
            elif value is not None and kind == "b":
                value = "TRUE" if value == "1" else "FALSE"
        if value == "":
            value = None
        values[col] = value
    width = max((k for k, v in values.items() if v is not None), default=0)
    return [values.get(i) for i in range(1, width + 1)]


def decode_first_sheet(content: bytes, max_columns: int | None = None) -> list[tuple[int, list[str | None]]]:
    """All rows of the first sheet (see ``iter_first_sheet``)."""
    return list(iter_first_sheet(content, max_columns))


ROWS_PER_BATCH = 10_000


def _decode_batches(max_columns: int | None):
    import pyarrow as pa

    out_schema = pa.schema(
        [("source_file", pa.string()), ("sheet_row", pa.int32()), ("cells", pa.list_(pa.string()))]
    )

    def emit(name, rows):
        return pa.RecordBatch.from_arrays(
            [
                pa.array([name] * len(rows), pa.string()),
                pa.array([r for r, _ in rows], pa.int32()),
                pa.array([c for _, c in rows], pa.list_(pa.string())),
            ],
            schema=out_schema,
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("source_file").to_pylist()
            for i, name in enumerate(names):
                content = batch.column("content")[i].as_py()
                rows = []
                for row in iter_first_sheet(content, max_columns):
                    rows.append(row)
                    if len(rows) == ROWS_PER_BATCH:
                        yield emit(name, rows)
                        rows = []
                if rows:
                    yield emit(name, rows)

    return run


def read_workbooks(
    spark: SparkSession,
    path: str,
    pattern: str = "*.xlsx",
    max_columns: int | None = None,
) -> DataFrame:
    """First sheet of every workbook under ``path`` matching ``pattern``,
    one row per sheet row. Leading blank rows are skipped by the file
    format itself; blank rows inside the sheet keep their numbers."""
    # One workbook per record. Arrow input batches are capped in bytes
    # (spark.sql.execution.arrow.maxBytesPerBatch), so a Python worker holds
    # a few workbooks at a time, and output rows leave in bounded batches.
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", True)
        .load(path)
        .select(F.element_at(F.split("path", "/"), -1).alias("source_file"), "content")
    )
    return files.mapInArrow(_decode_batches(max_columns), SCHEMA)


def write_xlsx(rows: list[list[str | None]]) -> bytes:
    """A minimal one-sheet .xlsx workbook holding ``rows`` as inline
    strings (empty cells are skipped). Used to export small tables and to
    build test workbooks."""

    def col_letters(i: int) -> str:
        s = ""
        while i:
            i, r = divmod(i - 1, 26)
            s = chr(65 + r) + s
        return s

    def esc(s: str) -> str:
        return s.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")

    sheet_rows = []
    for r, cells in enumerate(rows, start=1):
        cs = "".join(
            f'<c r="{col_letters(j)}{r}" t="inlineStr"><is><t xml:space="preserve">{esc(v)}</t></is></c>'
            for j, v in enumerate(cells, start=1)
            if v is not None
        )
        sheet_rows.append(f'<row r="{r}">{cs}</row>')
    sheet = (
        '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
        f'<worksheet xmlns="{_NS["m"]}"><sheetData>{"".join(sheet_rows)}</sheetData></worksheet>'
    )
    workbook = (
        '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
        f'<workbook xmlns="{_NS["m"]}" xmlns:r="{_NS["r"]}"><sheets>'
        '<sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
    )
    rels = (
        '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
        f'<Relationships xmlns="{_NS["pr"]}">'
        '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet"'
        ' Target="worksheets/sheet1.xml"/></Relationships>'
    )
    content_types = (
        '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
        '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
        '<Default Extension="xml" ContentType="application/xml"/>'
        '<Override PartName="/xl/workbook.xml" '
        'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
        '<Override PartName="/xl/worksheets/sheet1.xml" '
        'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
        "</Types>"
    )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("[Content_Types].xml", content_types)
        z.writestr("xl/workbook.xml", workbook)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
    return buf.getvalue()
