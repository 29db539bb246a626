"""Spreadsheet and CSV readers and snapshots, on files the tests write."""

import io
import os
import zipfile

from fiscalflow.session import work_folder
from fiscalflow.sources.delivery import write_sheets
from fiscalflow.sources.snapshot import snapshot_name, write_snapshot
from fiscalflow.sources.text_csv import file_headers, read_csv_cells, read_text_csv
from fiscalflow.sources.workbooks import decode_first_sheet, read_workbooks, write_xlsx


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_workbook_round_trip(spark):
    rows = [["Table 10.1"], [], ["Fiscal Year", "GDP", None, "Index"], ["2022 estimate", "1,234.5", "x", "1.0000"],
            ["TQ", "é & <ok>", None, None]]
    folder = _local(work_folder(spark, "xlsx"))
    os.makedirs(folder)
    with open(f"{folder}/2022_tbl.10.1.xlsx", "wb") as f:
        f.write(write_xlsx(rows))
    got = sorted((r["sheet_row"], list(r["cells"])) for r in read_workbooks(spark, folder).collect())
    assert got == [(1, ["Table 10.1"]), (2, []), (3, ["Fiscal Year", "GDP", None, "Index"]),
                   (4, ["2022 estimate", "1,234.5", "x", "1.0000"]), (5, ["TQ", "é & <ok>"])]
    capped = sorted((r["sheet_row"], list(r["cells"])) for r in read_workbooks(spark, folder, max_columns=2).collect())
    assert capped[2] == (3, ["Fiscal Year", "GDP"])


def test_shared_strings_and_numbers():
    # A workbook in the shape spreadsheet programs write: shared strings,
    # numeric cells and a skipped cell (made up for the test).
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    sheet = (f'<worksheet xmlns="{ns}"><sheetData><row r="2"><c r="A2" t="s"><v>1</v></c>'
             f'<c r="C2"><v>98.2</v></c></row><row r="3"><c r="B3" t="s"><v>0</v></c></row></sheetData></worksheet>')
    sst = f'<sst xmlns="{ns}"><si><t>Index</t></si><si><r><t>19</t></r><r><t>40</t></r></si></sst>'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{ns}"><sheets><sheet name="S" sheetId="1"/></sheets></workbook>')
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/sharedStrings.xml", sst)
    assert decode_first_sheet(buf.getvalue()) == [(2, ["1940", None, "98.2"]), (3, [None, "Index"])]


def test_csv_files_with_different_headers(spark):
    folder = _local(work_folder(spark, "csv"))
    os.makedirs(folder)
    # Two editions whose year columns differ: one scan per header keeps
    # every amount under its own year.
    with open(f"{folder}/BUDGET-2021-DB-2.csv", "w", newline="") as f:
        f.write('Agency Code,Account Name,2020,2021\r\n007," Fund, general ",NA,5\r\n')
    with open(f"{folder}/BUDGET-2022-DB-2.csv", "w", newline="") as f:
        f.write('Agency Code,Account Name,2021,2022\r\n007,"Line\nbreak",,"1,234"\r\n')
    df = read_text_csv(spark, [f"{folder}/BUDGET-2021-DB-2.csv", f"{folder}/BUDGET-2022-DB-2.csv"], clean_names=True)
    got = {r["source_file"]: r.asDict() for r in df.collect()}
    a, b = got["BUDGET-2021-DB-2.csv"], got["BUDGET-2022-DB-2.csv"]
    assert a["x2020"] is None and a["x2021"] == "5" and a["x2022"] is None and a["account_name"] == "Fund, general"
    assert b["x2021"] is None and b["x2022"] == "1,234" and b["x2020"] is None and b["account_name"] == "Line\nbreak"


def test_snapshot_is_complete_csv_with_na(spark):
    import datetime as dt

    folder = work_folder(spark, "snap")
    df = spark.createDataFrame([(1, None, 'say "hi"'), (2, 1.5, "x,y")], "fy int, v double, s string")
    when = dt.datetime(2021, 5, 28, 15, 0)
    path = write_snapshot(df, folder, "GDP.as.of.FY2022", when)
    assert path.endswith("/" + snapshot_name("GDP.as.of.FY2022", when))
    assert snapshot_name("GDP.as.of.FY2022", when) == "GDP.as.of.FY2022_Updated.2021-05-28.1500.csv"
    text = "".join(open(os.path.join(_local(path), p)).read() for p in sorted(os.listdir(_local(path))) if p.endswith(".csv"))
    assert "NA" in text and '"say ""hi"""' in text and '"x,y"' in text
    back = spark.read.option("header", True).option("escape", '"').csv(path).orderBy("fy").collect()
    assert [r["s"] for r in back] == ['say "hi"', "x,y"]


def test_release_files_are_tagged(spark):
    from fiscalflow.sources.text_csv import read_release_files

    folder = _local(work_folder(spark, "releases"))
    os.makedirs(folder)
    # Made-up sheet files of two releases and both budget types.
    with open(f"{folder}/BUDGET-2021-DB-1.csv", "w", newline="") as f:
        f.write("Agency Code,1976,TQ\r\n007,5,1\r\n")
    with open(f"{folder}/BUDGET-2022-DB-2.csv", "w", newline="") as f:
        f.write("Agency Code,1962\r\n029,-3\r\n")
    rows = read_release_files(spark, [f"{folder}/BUDGET-2021-DB-1.csv", f"{folder}/BUDGET-2022-DB-2.csv"]).collect()
    got = {(r["base_year"], r["budget_type"], r["agency_code"], r["x1976"], r["x1962"], r["tq"]) for r in rows}
    assert got == {(2021, "budget.authority", "007", "5", None, "1"), (2022, "outlays", "029", None, "-3", None)}


def test_large_workbook_leaves_in_bounded_batches(spark):
    from fiscalflow.sources import workbooks as W

    n = W.ROWS_PER_BATCH * 2 + 17
    rows = [[str(1940 + i % 90), f"{i}", None, f"{i}.5"] for i in range(n)]
    folder = _local(work_folder(spark, "big-xlsx"))
    os.makedirs(folder)
    with open(f"{folder}/big.xlsx", "wb") as f:
        f.write(write_xlsx(rows))
    got = read_workbooks(spark, folder).orderBy("sheet_row").collect()
    assert len(got) == n
    assert [r["sheet_row"] for r in got] == list(range(1, n + 1))
    assert list(got[-1]["cells"]) == [str(1940 + (n - 1) % 90), str(n - 1), None, f"{n - 1}.5"]


def test_repeated_headers_keep_every_column(spark):
    folder = _local(work_folder(spark, "dup-csv"))
    os.makedirs(folder)
    with open(f"{folder}/dup.csv", "w", newline="") as f:
        f.write("Code,Code,Name\r\n1,2,x\r\n")
    row = read_text_csv(spark, [f"{folder}/dup.csv"], file_column=None).collect()[0].asDict()
    assert row == {"Code": "1", "Code_2": "2", "Name": "x"}


def test_blank_header_is_named_by_position(spark):
    folder = _local(work_folder(spark, "blank-csv"))
    os.makedirs(folder)
    with open(f"{folder}/blank.csv", "w", newline="") as f:
        f.write("Code,,Name\r\n1,2,x\r\n")
    row = read_text_csv(spark, [f"{folder}/blank.csv"], clean_names=True, file_column=None).collect()[0].asDict()
    assert row == {"code": "1", "column_2": "2", "name": "x"}


def test_headers_are_read_in_one_job(spark):
    folder = _local(work_folder(spark, "many-csv"))
    os.makedirs(f"{folder}/later")
    # Made-up files: blank lines ahead of a header, a line break inside one, and an empty file.
    texts = {f"f{i}.csv": f"a,b{i % 3}\r\n1,2\r\n" for i in range(20)}
    texts |= {"later/late.csv": '\r\n" a ","x\ny"\r\n3,4,5\r\n', "empty.csv": ""}
    for name, text in texts.items():
        with open(f"{folder}/{name}", "w", newline="") as f:
            f.write(text)
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("headers", "headers")
    found = file_headers(spark, folder, "*.csv")
    assert len(tracker.getJobIdsForGroup("headers")) <= 2
    headers = {r["path"].rsplit("/", 1)[1]: r["header"] for r in found.collect()}
    assert len(headers) == 21 and headers["f4.csv"] == ["a", "b1"] and headers["late.csv"] == ["a", "x\ny"]
    rows, named = read_csv_cells(spark, folder)
    cells = {r["source_file"]: r["cells"] for r in rows.collect()}
    assert len(cells) == 21 and cells["f4.csv"] == ["1", "2"] and cells["late.csv"] == ["3", "4"]
    assert named.where("source_file = 'late.csv' AND header = 'a'").first()["col_no"] == 1


def test_many_small_files_share_tasks(spark):
    folder = _local(work_folder(spark, "small-csv"))
    os.makedirs(folder)
    # Made-up files with columns in changing places; the last cell has no header.
    for i in range(120):
        with open(f"{folder}/f{i}.csv", "w", newline="") as f:
            f.write(f"a,b\r\n {i} ,NA,x\r\n" if i % 2 else f"b,c,a\r\n,z,{i}\r\n")
    assert len(os.listdir(_local(file_headers(spark, folder).inputFiles()[0].rsplit("/", 1)[0]))) < 120
    rows = read_text_csv(spark, [folder])
    assert rows.rdd.getNumPartitions() < 60
    assert {(r["source_file"], r["a"], r["b"], r["c"]) for r in rows.collect()} == {(f"f{i}.csv", str(i), None, None if i % 2 else "z") for i in range(120)}


def test_sheets_are_delivered_in_complete_parts(spark):
    folder = work_folder(spark, "delivered")
    rows = [(name, ["n", "text"], i, [str(i), 'a "b", c' if i % 2 else None]) for name in ("x.csv", "y.xls") for i in range(1, 26)]
    sheets = spark.createDataFrame(rows, "file_name string, header array<string>, sheet_row long, cells array<string>")
    for _ in range(2):  # as if all tasks were repeated
        files = {r["file_name"]: r["file_rows"] for r in write_sheets(sheets, folder, rows_per_file=10).collect()}
    assert files == {f"{stem}{part}.{kind}": n for stem, kind in (("x", "csv"), ("y", "xlsx")) for part, n in (("", 10), (".part1", 10), (".part2", 5))}
    assert sorted(os.listdir(_local(folder))) == sorted(files)
    cells, _ = read_csv_cells(spark, folder)
    want = sorted((str(i), 'a "b", c' if i % 2 else None) for i in range(1, 26))
    assert sorted(tuple(r["cells"]) for r in cells.collect()) == want
    books = read_workbooks(spark, folder).where("sheet_row > 1").collect()
    assert sorted((r["cells"] + [None])[0:2] if len(r["cells"]) == 1 else r["cells"] for r in books) == [list(w) for w in want]


def test_cells_are_trimmed_and_placed_once(spark):
    folder = _local(work_folder(spark, "csv-cells"))
    os.makedirs(folder)
    # Made-up cells: white space inside the quotes, around 'NA' and alone.
    with open(f"{folder}/a.csv", "w", newline="") as f:
        f.write('a,b,c,d\r\n"\t x ", " NA ","  ",N A\r\n')
    rows = read_text_csv(spark, [folder], file_column=None)
    assert [tuple(r) for r in rows.collect()] == [("x", None, None, "N A")]
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("trim(") == 1 and plan.count("element_at(") == 1
