"""Header-first CSV files read with every column as text.

A single multi-file CSV scan applies one header to every file by position,
which files amounts under the wrong years when releases differ in layout.
The header rows of all files are therefore read first, in one job. One scan then
reads the cells of all files: ``read_text_csv`` lines them up by column name;
``read_csv_cells`` leaves them in their places, with the headers beside them.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fiscalflow.session import work_folder

WHITE_SPACE = " \t\n\v\f\r"


def clean_column_name(header: str) -> str:
    """Lower snake case: runs of characters other than ASCII letters and
    digits become one '_', '_' is trimmed at both ends, a leading digit gets
    an 'x' prefix."""
    name = re.sub(r"[^a-z0-9]+", "_", header.lower()).strip("_")
    if not name:
        return "x"
    return "x" + name if name[:1].isdigit() else name


def clean_column_names(headers: list[str]) -> list[str]:
    """Clean every header; a repeated name gets '_2', '_3', ... in order."""
    seen: dict[str, int] = {}
    out = []
    for h in headers:
        base = clean_column_name(h or "")
        seen[base] = seen.get(base, 0) + 1
        out.append(base if seen[base] == 1 else f"{base}_{seen[base]}")
    return out


def _csv_reader(spark: SparkSession):
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("quote", '"')
        .option("ignoreLeadingWhiteSpace", True)
        .option("ignoreTrailingWhiteSpace", True)
    )


def numbered_names(headers: list[str]) -> list[str]:
    """Headers as given; a repeated one gets '_2', '_3', ... in order, so no
    column is lost."""
    seen: dict[str, int] = {}
    out = []
    for h in headers:
        seen[h] = seen.get(h, 0) + 1
        out.append(h if seen[h] == 1 else f"{h}_{seen[h]}")
    return out


def first_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first record of every file among the lines, cells trimmed. The lines of
    a file come one after another."""
    lines = (line for batch in batches for line in zip(batch["path"].to_pylist(), batch["value"].to_pylist()))
    for path, of_file in groupby(lines, key=itemgetter(0)):
        record = next((r for r in csv.reader(line + "\n" for _, line in of_file) if r), None)
        if record is not None:
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([[h.strip(WHITE_SPACE) for h in record]])], names=["path", "header"])


def file_headers(spark: SparkSession, paths: str | list[str], pattern: str = "*") -> DataFrame:
    """(path, header array<string>) of every CSV file that has any record, read
    in one job. A task takes many small files, so that thousands of them do not
    cost a task and a Python worker each."""
    files = spark.read.option("pathGlobFilter", pattern).option("recursiveFileLookup", True).text(paths)
    lines = files.where("_metadata.file_block_start = 0").select("value", F.col("_metadata.file_path").alias("path"))
    found = work_folder(spark, "headers")
    lines.mapInArrow(first_records, "path string, header array<string>").write.parquet(found)
    return spark.read.schema("path string, header array<string>").parquet(found)


def read_csv_cells(spark: SparkSession, path: str, pattern: str = "*.csv") -> tuple[DataFrame, DataFrame]:
    """The rows (source_file, cells array<string>) and headers (source_file,
    col_no, header) of all CSV files in a folder. One scan reads them all: a cell
    keeps its place, and the header of its own file says what it is. Cells are
    trimmed; empty cells and 'NA' are null. Cells past the longest header are
    left out."""
    headers = file_headers(spark, path, pattern)
    width = headers.agg(F.max(F.size("header"))).first()[0] or 1
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(width)])
    files = _csv_reader(spark).option("pathGlobFilter", pattern).option("recursiveFileLookup", True).schema(schema).option("enforceSchema", True).csv(path)
    rows = files.select(
        F.element_at(F.split("_metadata.file_path", "/"), -1).alias("source_file"), text_cells(F.array(*schema.names)).alias("cells")
    )
    named = headers.select(F.element_at(F.split("path", "/"), -1).alias("source_file"), F.posexplode("header").alias("pos", "header"))
    return rows, named.select("source_file", (F.col("pos") + 1).alias("col_no"), F.nullif("header", F.lit("")).alias("header"))


def trimmed(cell: F.Column) -> F.Column:
    """A cell without white space around it; null if nothing is left."""
    return F.nullif(F.btrim(cell, F.lit(WHITE_SPACE)), F.lit(""))


def text_cells(cells: F.Column) -> F.Column:
    """CSV cells trimmed; empty and 'NA' are null. All are trimmed before any is
    compared, as a cell would be trimmed again for each comparison."""
    stripped = F.transform(cells, lambda cell: F.btrim(cell, F.lit(WHITE_SPACE)))
    return F.transform(stripped, lambda cell: F.when(~cell.isin("", "NA"), cell))


def read_text_csv(
    spark: SparkSession,
    paths: list[str],
    clean_names: bool = False,
    file_column: str | None = "source_file",
) -> DataFrame:
    """Read CSV files, or all files in folders, as text: cells are trimmed, empty
    cells and 'NA' are null. Columns are lined up by name, so a column missing
    from some files is null there. With ``file_column`` each row carries the name
    of its file.

    One scan reads all files. What the columns of a file are called follows from
    its header, one short row per file, and from the table of different headers;
    both are broadcast."""
    if not paths:
        raise ValueError("no CSV files given")
    headers = file_headers(spark, paths)
    layouts = headers.groupBy("header").agg(F.min("path").alias("first")).orderBy("first").collect()
    if not layouts:
        raise ValueError("none of the CSV files has a record")
    named = []
    for layout in layouts:
        # A header with no usable text is named by its position.
        given = [h if h.strip() else f"column_{i + 1}" for i, h in enumerate(layout["header"])]
        names = clean_column_names(given) if clean_names else numbered_names(given)
        named.append({name: i + 1 for i, name in enumerate(names)} | ({file_column: None} if file_column else {}))
    all_names = list(dict.fromkeys(name for names in named for name in names))
    positions = spark.createDataFrame(
        [(layout["header"], i, [names.get(name) for name in all_names]) for i, (layout, names) in enumerate(zip(layouts, named))],
        "header array<string>, layout int, positions array<int>",
    )
    of_file = headers.join(F.broadcast(positions.select("header", "layout")), "header").select("path", "layout")
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(max(len(x["header"]) for x in layouts))])
    files = _csv_reader(spark).option("recursiveFileLookup", True).schema(schema).option("enforceSchema", True).csv(paths)
    rows = files.select(F.col("_metadata.file_path").alias("path"), text_cells(F.array(*schema.names)).alias("cells"))
    placed = rows.join(F.broadcast(of_file), "path").join(F.broadcast(positions.drop("header")), "layout")
    # The cells are put in order as an array: a search for each of many columns makes
    # more generated code than Java compiles.
    ordered = placed.select(
        F.element_at(F.split("path", "/"), -1).alias("file"), F.transform("positions", lambda position: F.try_element_at("cells", position)).alias("cells")
    )
    return ordered.select(*[(F.col("file") if name == file_column else F.get("cells", F.lit(i))).alias(name) for i, name in enumerate(all_names)])


def read_release_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Account sheet files of many releases read as text under their own
    headers (clean names), stacked by column name and tagged with the
    release year and budget type taken from each file name."""
    from fiscalflow.functions.text import release_budget_type, release_year

    df = read_text_csv(spark, paths, clean_names=True, file_column="source_file")
    return df.withColumns(
        {"base_year": release_year("source_file"), "budget_type": release_budget_type("source_file")}
    )
