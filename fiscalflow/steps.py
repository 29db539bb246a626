"""One job per pipeline step, run over the whole landed tables.

Each job isolates a single step of the refresh and returns its input
beside its output, so a step can be inspected or checked on its own. All
take (spark, folder) like the jobs in ``fiscalflow.jobs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalflow.functions import text as X
from fiscalflow.functions.text import OUTLAYS
from fiscalflow.operators import cells as CE
from fiscalflow.operators import classify as C
from fiscalflow.operators import headers as HD
from fiscalflow.operators import prices as P
from fiscalflow.plans import history as H
from fiscalflow.sources.tables import BudgetTables, load_budget_tables

REFRESH = H.Refresh()
KEYS = ("batch_id", "sheet_row")


def _t(spark: SparkSession, folder: str) -> BudgetTables:
    return load_budget_tables(spark, folder)


def _wide(t: BudgetTables) -> DataFrame:
    return CE.wide_account_rows(t.account_sheets, t.load_batches, t.sheet_headers)


def _long(t: BudgetTables) -> DataFrame:
    """Unpivoted year cells with their raw text."""
    return CE.unpivot_years(_wide(t), keep=KEYS)


def _price_rows(t: BudgetTables) -> DataFrame:
    return P.labelled_price_rows(t.price_sheets, t.index_base_map)


# Projections ---------------------------------------------------------------

def clean_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every spelling of a sheet header beside its lower snake-case name."""
    headers = _t(spark, folder).sheet_headers
    return headers.select("header", X.clean_name_base("header").alias("clean_name")).distinct()


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Price-sheet cells A to C renamed by position to the year label, GDP
    and index text, tagged with their release."""
    rows = _price_rows(_t(spark, folder))
    return rows.select(
        "source_file", "sheet_row", "table_base_year", F.col("a").alias("fy_label"),
        F.col("b").alias("amount_gdp_text"), F.col("c").alias("index_text"),
    )


def drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Stacked sheet rows keeping the descriptors and year cells only: the
    transition-quarter column and the file's helper columns are left out."""
    wide = _wide(_t(spark, folder))
    years = F.transform("years", lambda y: F.struct(y["fy"].alias("fy"), CE.cell_at("cells", y["pos"]).alias("cell")))
    return wide.select(*KEYS, "base_year", "budget_type", *HD.DESCRIPTORS, years.alias("year_cells"))


def order_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Stacked sheet rows with the known descriptors in their published order
    and after them, as a map, the cells of all others that a file prints."""
    t = _t(spark, folder)
    positions = HD.file_layouts(t.sheet_headers).select("source_file", "positions")
    years = F.transform("years", lambda y: y["pos"])
    known = [F.lit(name) for name in (*HD.DESCRIPTORS, "tq")]
    others = F.map_filter("positions", lambda name, pos: ~name.isin(*known) & ~F.array_contains(years, pos))
    cells = F.transform_values(others, lambda name, pos: CE.cell_at("cells", pos))
    return _wide(t).join(positions, "source_file").select(*KEYS, "base_year", "budget_type", *HD.DESCRIPTORS, cells.alias("others"))


def pad_code_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The function lookup's codes as landed and padded."""
    lookup = _t(spark, folder).budget_subfunctions
    codes = [c for c in lookup.columns if "code" in c]
    return lookup.select(*codes, *[X.pad_code(c).alias(f"padded_{c}") for c in codes])


# Filters -------------------------------------------------------------------

def drop_non_data_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Price rows with a year label and an index that is not the transition
    quarter."""
    rows = _price_rows(_t(spark, folder))
    return rows.where(F.col("a").isNotNull() & F.col("c").isNotNull() & (F.col("a") != "TQ"))


def drop_incomplete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Price rows after the incomplete ones (any null among release, year,
    GDP, index and base year) are dropped."""
    df = drop_non_data_rows(spark, folder).select("table_base_year", "fy", "b", "c", "index_base_year")
    return df.dropna(how="any")


def select_budget_type(spark: SparkSession, folder: str) -> DataFrame:
    """Stacked sheet rows of the outlays budget type."""
    return _wide(_t(spark, folder)).where(F.col("budget_type") == OUTLAYS).drop("years", "columns")


def select_release(spark: SparkSession, folder: str) -> DataFrame:
    """History rows and whether they belong to the target release."""
    return _labels(spark, folder, "amount", (F.col("base_year") == REFRESH.target_year).alias("selected"))


def drop_zero_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Long cells whose amount is not zero (negatives stay)."""
    t = _t(spark, folder)
    return CE.account_year_cells_from_wide(_wide(t), keep=KEYS).where(F.col("amount") != 0)


def filter_defense_horizon(spark: SparkSession, folder: str) -> DataFrame:
    """History rows and whether they are defense rows from their release's
    latest actual year onward."""
    return _labels(spark, folder, "national_defense", "year_offset", H.is_defense_projection().alias("selected"))


# Reshaping -----------------------------------------------------------------

def stack_releases(spark: SparkSession, folder: str) -> DataFrame:
    """Sheet rows of every release and type lined up by column name; a
    column a file lacks is null."""
    return _wide(_t(spark, folder)).drop("years", "columns")


def unpivot_years(spark: SparkSession, folder: str) -> DataFrame:
    """One row per sheet row and year column with the raw cell text; empty
    cells stay."""
    return _long(_t(spark, folder))


# Joins ---------------------------------------------------------------------

def attach_index_base_year(spark: SparkSession, folder: str) -> DataFrame:
    """Price rows with their release's index base year (null on a miss)."""
    return _price_rows(_t(spark, folder)).select("source_file", "sheet_row", "table_base_year", "index_base_year")


def attach_budget_function(spark: SparkSession, folder: str) -> DataFrame:
    """Nonzero long cells with function code and title by padded
    subfunction code."""
    t = _t(spark, folder)
    cells = CE.account_year_cells_from_wide(_wide(t), keep=KEYS).where(F.col("amount") != 0)
    return C.attach_budget_function(cells, t.budget_subfunctions)


def attach_deflators(spark: SparkSession, folder: str) -> DataFrame:
    """History rows with the target release's indices by fiscal year."""
    h = H.account_history(_t(spark, folder), REFRESH)
    return h.select("base_year", "fy", "amount", *[c for c in REFRESH.index_columns() if c.startswith("deflator_index")])


def anchor_index(spark: SparkSession, folder: str) -> DataFrame:
    """The target release's index in the target year (fails when that year
    is missing or repeated)."""
    t = _t(spark, folder)
    current = P.release_deflators(P.deflator_history(t.price_sheets, t.index_base_map), REFRESH.target_year)
    anchor = P.anchor_index(current, REFRESH.target_year)
    return t.index_base_map.where(F.col("table_base_year") == REFRESH.target_year).select(
        "table_base_year", anchor.alias("anchor_index")
    )


# Aggregation ---------------------------------------------------------------

def any_row_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Per budget type: does any row of its whole long table carry
    bea_category 'Discretionary'?"""
    wide = _wide(_t(spark, folder)).where(F.size("years") > 0)
    return wide.groupBy("budget_type").agg(F.max(C.is_discretionary()).alias("any_discretionary"))


# Scalar functions ----------------------------------------------------------

def parse_year_label(spark: SparkSession, folder: str) -> DataFrame:
    """Price-table year labels and the fiscal year read from each."""
    rows = _price_rows(_t(spark, folder))
    return rows.select("source_file", "sheet_row", F.col("a").alias("label"), X.parse_year_label("a").alias("fy"))


def parse_year_header(spark: SparkSession, folder: str) -> DataFrame:
    """Sheet headers and the year of those made of exactly four digits."""
    named = HD.clean_header_names(_t(spark, folder).sheet_headers)
    return named.select("source_file", "col_no", "clean_name", X.parse_year_header("header").alias("fy"))


def parse_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Year cells with the first number in their text (null if none)."""
    long = _long(_t(spark, folder))
    return long.select(*KEYS, "fy", "cell", X.parse_amount("cell").alias("number"))


def to_number(spark: SparkSession, folder: str) -> DataFrame:
    """GDP and index cells read strictly as plain numbers."""
    rows = _price_rows(_t(spark, folder))
    return rows.select("source_file", "sheet_row", "b", X.to_number("b").alias("gdp_billions"), "c",
                       X.to_number("c").alias("index"))


def scale_units(spark: SparkSession, folder: str) -> DataFrame:
    """Account amounts from thousands and GDP from billions to dollars."""
    t = _t(spark, folder)
    accounts = _long(t).select(F.lit("account").alias("measure"), "fy", "cell", (X.parse_amount("cell") * 1000.0).alias("dollars"))
    gdp = _price_rows(t).where("fy IS NOT NULL")
    return accounts.unionByName(gdp.select(F.lit("gdp").alias("measure"), "fy", F.col("b").alias("cell"), (X.to_number("b") * P.GDP_UNIT).alias("dollars")))


def fill_missing_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Blank or unparseable amounts counted as zero."""
    long = _long(_t(spark, folder))
    return long.select(*KEYS, "fy", "cell", X.parse_amount_dollars("cell").alias("amount"))


def pad_code(spark: SparkSession, folder: str) -> DataFrame:
    """Subfunction codes as landed and padded to three characters."""
    wide = _wide(_t(spark, folder))
    return wide.select(*KEYS, "subfunction_code", X.pad_code("subfunction_code").alias("padded"))


# Labels and constant dollars -----------------------------------------------

def _labels(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    h = H.account_history(_t(spark, folder), REFRESH)
    return h.select("base_year", "fy", "agency_code", "bureau_name", "account_name", "function_code", "bea_category", *cols)


def flag_national_defense(spark: SparkSession, folder: str) -> DataFrame:
    """History rows with the national-defense flag (function 050)."""
    return _labels(spark, folder, "national_defense")


def year_offset(spark: SparkSession, folder: str) -> DataFrame:
    """History rows with fiscal year minus release year."""
    return _labels(spark, folder, "year_offset")


def enacted_category(spark: SparkSession, folder: str) -> DataFrame:
    """History rows with their status: request, enacted, actual or projected."""
    return _labels(spark, folder, "year_offset", "enacted_category")


def bca_original_category(spark: SparkSession, folder: str) -> DataFrame:
    """History rows with the original BCA security label (table-wide test)."""
    return _labels(spark, folder, "bca_original_category")


def bca_revised_category(spark: SparkSession, folder: str) -> DataFrame:
    """History rows with the revised BCA defense label."""
    return _labels(spark, folder, "bca_revised_category")


def rebase_index(spark: SparkSession, folder: str) -> DataFrame:
    """The target release's index and the index rebased to the target year."""
    t = _t(spark, folder)
    gdp = P.real_gdp(P.deflator_history(t.price_sheets, t.index_base_map), REFRESH.target_year, REFRESH.index_base_year)
    return gdp.select("fy", P.index_column(REFRESH.index_base_year), P.index_column(REFRESH.target_year))


def deflate(spark: SparkSession, folder: str) -> DataFrame:
    """History amounts in index-base-year and target-year dollars."""
    h = H.account_history(_t(spark, folder), REFRESH)
    return h.select("base_year", "fy", "amount", *[c for c in REFRESH.index_columns() if c.startswith("amount_deflated")])