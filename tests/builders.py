"""Small landed tables built inside the tests. All names, codes and
amounts here are made up for the tests."""

from __future__ import annotations

import datetime as dt

from fiscalflow.sources.tables import BudgetTables

DESCRIPTOR_HEADERS = [
    "Agency Code", "Agency Name", "Bureau Code", "Bureau Name", "Account Code", "Account Name",
    "Treasury Agency Code", "Subfunction Code", "Subfunction Title", "BEA Category", "On- or Off- Budget",
]

SUBFUNCTIONS = [
    ("50", "SECURITY", "51"), ("50", "SECURITY", "53"), ("50", "SECURITY", "54"),
    ("150", "FOREIGN", "151"), ("250", "SCIENCE", "251"), ("550", "HEALTH", "551"), ("999", "OTHER", "999"),
]

INDEX_2022 = {2018: "1.1026", 2019: "1.1244", 2020: "1.1385", 2021: "1.1578", 2022: "1.1791", 2023: "1.2019"}


def header_rows(source_file: str, years: list[int], tq_after: int | None = None) -> list[tuple]:
    names = list(DESCRIPTOR_HEADERS)
    for y in years:
        names.append(str(y))
        if tq_after is not None and y == tq_after:
            names.append("TQ")
    return [(source_file, i, h) for i, h in enumerate(names, start=1)]


def sheet_row(agency, bureau_name, account, account_name, sub, bea, years: list[int], cells: dict, tq=None):
    """Cells of one sheet row laid out under a header with ``years`` and a
    transition quarter right after the descriptors' years order."""
    row = [agency, "Agency", "01", bureau_name, account, account_name, "97", sub, "Sub", bea, "On-budget"]
    for y in years:
        row.append(cells.get(y))
    return row


def price_rows(source_file: str, index: dict[int, str], gdp: dict[int, str] | None = None) -> list[tuple]:
    rows = [(source_file, 1, ["Table 10.1"]), (source_file, 2, ["Fiscal Year", "GDP", "Index"])]
    n = 3
    for fy, ix in sorted(index.items()):
        g = (gdp or {}).get(fy, "1000.0")
        rows.append((source_file, n, [str(fy), g, ix]))
        n += 1
    rows.append((source_file, n, ["TQ", "1", "1"]))
    return rows


def tables(spark, landings, headers, sheets, prices, subfunctions=SUBFUNCTIONS, base_map=((2022, 2012),)) -> BudgetTables:
    """landings: (batch_id, source_file, chunk, landed_at); sheets:
    (batch_id, sheet_row, cells)."""
    lb = spark.createDataFrame(
        [(b, f, c, t, 0, None) for b, f, c, t in landings],
        "batch_id bigint, source_file string, chunk int, landed_at timestamp, declared_rows bigint, byte_size bigint",
    )
    return BudgetTables(
        account_sheets=spark.createDataFrame(sheets, "batch_id bigint, sheet_row bigint, cells array<string>"),
        load_batches=lb,
        sheet_headers=spark.createDataFrame(headers, "source_file string, col_no int, header string"),
        price_sheets=spark.createDataFrame(prices, "source_file string, sheet_row int, cells array<string>"),
        budget_subfunctions=spark.createDataFrame(
            list(subfunctions), "function_code string, function_title string, subfunction_code string"
        ),
        index_base_map=spark.createDataFrame(list(base_map), "table_base_year int, index_base_year int"),
    )


T0 = dt.datetime(2021, 2, 1, 12, 0, 0)
