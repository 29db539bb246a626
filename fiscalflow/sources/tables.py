"""The landed tables a yearly refresh reads.

``account_sheets`` and ``load_batches`` grow with every landing; the header
rows, price tables and lookups stay small and fixed.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from fiscalflow.session import INPUT_PARTITIONS

TABLE_NAMES = (
    "account_sheets",
    "load_batches",
    "sheet_headers",
    "price_sheets",
    "budget_subfunctions",
    "index_base_map",
)


@dataclass(frozen=True)
class BudgetTables:
    """Landed inputs of one refresh.

    account_sheets: (batch_id, sheet_row, cells array<string>), one row per
        landed sheet row; cells follow the header of the row's file.
    load_batches: (batch_id, source_file, chunk, landed_at, declared_rows,
        byte_size), one row per landing of a file chunk.
    sheet_headers: (source_file, col_no, header), the header row of every
        account sheet file.
    price_sheets: (source_file, sheet_row, cells), raw rows of each
        release's GDP and price-index table.
    budget_subfunctions: (function_code, function_title, subfunction_code).
    index_base_map: (table_base_year, index_base_year).
    """

    account_sheets: DataFrame
    load_batches: DataFrame
    sheet_headers: DataFrame
    price_sheets: DataFrame
    budget_subfunctions: DataFrame
    index_base_map: DataFrame

    def with_landings(self, account_sheets: DataFrame, load_batches: DataFrame) -> "BudgetTables":
        """The same static tables with other landed rows and manifest."""
        return replace(self, account_sheets=account_sheets, load_batches=load_batches)


def load_budget_tables(spark: SparkSession, folder: str) -> BudgetTables:
    """Read the six landed tables from ``{folder}/{name}.parquet``. If the
    session sets ``spark.fiscalflow.inputPartitions``, the sheet table is
    dealt into that many partitions."""
    base = folder.rstrip("/")
    frames = {name: spark.read.parquet(f"{base}/{name}.parquet") for name in TABLE_NAMES}
    partitions = spark.conf.get(INPUT_PARTITIONS, None)
    if partitions:
        frames["account_sheets"] = frames["account_sheets"].repartition(int(partitions))
    return BudgetTables(**frames)
