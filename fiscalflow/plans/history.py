"""The account history: every release's account lines, one row per line,
release and fiscal year, classified and in constant dollars.

Plan shape (no shuffle of the fact rows): scan ``account_sheets`` ->
broadcast-join the current landings (drops superseded and unknown batches)
-> broadcast-join the per-file layouts -> pick descriptors and unpivot the
year cells -> drop zero amounts -> broadcast-join the function lookup ->
labels -> broadcast-join the target release's indices by fiscal year. The
table-wide discretionary test is a scalar subquery that stops at the first
matching row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalflow.functions.text import OUTLAYS, pad_code
from fiscalflow.operators import classify as C
from fiscalflow.operators.cells import account_year_cells_from_wide, wide_account_rows, year_amounts
from fiscalflow.operators.headers import DESCRIPTORS, file_layouts
from fiscalflow.operators.landings import current_landings
from fiscalflow.operators.prices import deflated_column, deflator_history, index_column, real_gdp
from fiscalflow.sources.tables import BudgetTables

TABLE_SCOPE = "table"
ROW_SCOPE = "row"


@dataclass(frozen=True)
class Refresh:
    """Parameters of a yearly refresh: the target release (whose price
    table deflates every release), the year in which that table's index
    equals 1, and the budget type published."""

    target_year: int = 2022
    index_base_year: int = 2012
    budget_type: str = OUTLAYS

    def index_columns(self) -> list[str]:
        years = [self.index_base_year]
        if self.target_year != self.index_base_year:
            years.append(self.target_year)
        return [index_column(y) for y in years] + [deflated_column(y) for y in years]


LINE_COLUMNS = (
    "budget_type",
    "base_year",
    "function_code",
    "function_title",
    "subfunction_code",
    "subfunction_title",
    "agency_code",
    "agency_name",
    "bureau_code",
    "bureau_name",
    "account_code",
    "account_name",
    "treasury_agency_code",
    "bea_category",
    "on_or_off_budget",
    "year_offset",
    "enacted_category",
    "national_defense",
    "bca_revised_category",
    "bca_original_category",
    "fy",
    "amount",
    "grant_non_grant_split",
)

SECURITY_RULE = "_security_rule"

# Columns of a history row that depend only on its own landing; the
# table-wide label and the indices are added on top of them.
LOCAL_COLUMNS = tuple(c for c in LINE_COLUMNS if c != "bca_original_category") + (SECURITY_RULE,)


def history_columns(refresh: Refresh) -> list[str]:
    return [*LINE_COLUMNS, *refresh.index_columns()]


def wide_rows_of_type(tables: BudgetTables, budget_type: str) -> DataFrame:
    """Current sheet rows of one budget type with descriptors picked."""
    wide = wide_account_rows(tables.account_sheets, tables.load_batches, tables.sheet_headers)
    return wide.where(F.col("budget_type") == F.lit(budget_type))


def any_discretionary(wide: DataFrame) -> Column:
    """Scalar subquery: does any row of ``wide`` that reaches the long table
    (its file has year columns) carry bea_category 'Discretionary'? The
    subquery stops at the first such row."""
    hit = wide.where((F.size("years") > 0) & C.is_discretionary()).select(F.lit(True).alias("hit")).limit(1)
    return F.coalesce(hit.scalar(), F.lit(False))


def local_history(wide: DataFrame, budget_subfunctions: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """History columns that depend only on the row itself: unpivoted,
    nonzero amounts with function, defense flag, offset, status and the
    revised BCA label, plus the row's security-rule test. ``keep`` columns
    of ``wide`` are carried along."""
    cells = account_year_cells_from_wide(wide, keep).where(F.col("amount") != 0)
    with_fn = C.attach_budget_function(cells, budget_subfunctions)
    offset = C.year_offset()
    labelled = with_fn.select(
        *keep,
        *[F.col(c) for c in ("budget_type", "base_year", "function_code", "function_title")],
        *[F.col(c) for c in DESCRIPTORS],
        offset.alias("year_offset"),
        C.enacted_category(offset).alias("enacted_category"),
        C.national_defense().alias("national_defense"),
        C.bca_revised_category().alias("bca_revised_category"),
        "fy",
        "amount",
        C.security_rule().alias(SECURITY_RULE),
    )
    return labelled.select(*LOCAL_COLUMNS, *keep)


# What ``packed_history`` has beside the nonzero amounts.
PACKED_COLUMNS = tuple(c for c in LOCAL_COLUMNS if c not in ("year_offset", "enacted_category", "fy", "amount"))


def packed_history(wide: DataFrame, budget_subfunctions: DataFrame, keep: tuple[str, ...] = (), more: tuple[str, ...] = ()) -> DataFrame:
    """``local_history`` with one row per sheet row and its nonzero amounts in an
    array of (fy, amount), so that moving and storing the rows costs no more than
    the sheets do. What ``more`` names in the layout's years follows each amount."""
    descriptors = [pad_code(c).alias(c) if c == "subfunction_code" else F.col(c) for c in DESCRIPTORS]
    rows = wide.select(*keep, "base_year", "budget_type", *descriptors, year_amounts(more).alias("amounts"))
    labelled = C.attach_budget_function(rows, budget_subfunctions).withColumns({
        "national_defense": C.national_defense(), "bca_revised_category": C.bca_revised_category(), SECURITY_RULE: C.security_rule(),
    })
    return labelled.select(*PACKED_COLUMNS, "amounts", *keep)


def packed_account_history(tables: BudgetTables, budget_types: tuple[str, ...] = (OUTLAYS,), refresh: Refresh | None = None) -> DataFrame:
    """``packed_history`` of the landed tables. With ``refresh``, each amount is
    followed by its value in the target year's dollars. The indices join the
    years of the file layouts, a few dozen per file, and not the amounts."""
    wide = wide_account_rows(tables.account_sheets, tables.load_batches, tables.sheet_headers)
    wide = wide.where(F.col("budget_type").isin(*budget_types))
    if refresh is None:
        return packed_history(wide, tables.budget_subfunctions)
    years = file_layouts(tables.sheet_headers).select("source_file", F.inline("years"))
    years = years.join(target_indices(tables, refresh), "fy", "left").groupBy("source_file").agg(
        F.collect_list(F.struct("fy", "pos", F.col(index_column(refresh.target_year)).alias("index"))).alias("years")
    )
    real = deflated_column(refresh.target_year)
    deflated = lambda x: F.struct(x["fy"].alias("fy"), x["amount"].alias("amount"), F.try_divide(x["amount"], x["index"]).alias(real))
    packed = packed_history(wide.drop("years").join(F.broadcast(years), "source_file"), tables.budget_subfunctions, more=("index",))
    return packed.withColumn("amounts", F.transform("amounts", deflated))


def unpacked_history(packed: DataFrame) -> DataFrame:
    """The rows of ``local_history`` from those of ``packed_history``."""
    offset = C.year_offset()
    rows = packed.select(*PACKED_COLUMNS, F.inline("amounts"))
    return rows.withColumns({"year_offset": offset, "enacted_category": C.enacted_category(offset)}).select(*LOCAL_COLUMNS)


def target_indices(tables: BudgetTables, refresh: Refresh) -> DataFrame:
    """(fy, index columns) of the target release's price table: the index
    on its own base and rebased to the target year."""
    return release_indices(deflator_history(tables.price_sheets, tables.index_base_map), refresh)


def release_indices(deflators: DataFrame, refresh: Refresh) -> DataFrame:
    """The target release's indices from the price history of all releases."""
    gdp = real_gdp(deflators, refresh.target_year, refresh.index_base_year)
    idx = [c for c in refresh.index_columns() if c.startswith("deflator_index")]
    return gdp.select("fy", *idx)


def finish_history(local: DataFrame, gate: Column, indices: DataFrame, refresh: Refresh, keep: tuple[str, ...] = ()) -> DataFrame:
    """Add the original BCA label under ``gate`` and the constant-dollar
    columns, with the indices joined by fiscal year. They are one row per
    year and are broadcast: a shuffle by year would put all rows of a year into
    one task. ``keep`` columns of ``local`` follow."""
    labelled = local.withColumn(
        "bca_original_category",
        F.when(F.coalesce(gate, F.lit(False)) & F.col(SECURITY_RULE), C.BCA_SECURITY).otherwise(C.BCA_NON_SECURITY),
    )
    joined = labelled.join(F.broadcast(indices), "fy", "left")
    years = [refresh.index_base_year] + (
        [refresh.target_year] if refresh.target_year != refresh.index_base_year else []
    )
    for y in years:
        joined = joined.withColumn(deflated_column(y), F.try_divide(F.col("amount"), F.col(index_column(y))))
    return joined.select(*history_columns(refresh), *keep)


def account_history(
    tables: BudgetTables,
    refresh: Refresh = Refresh(),
    scope: str = TABLE_SCOPE,
) -> DataFrame:
    """The long history of ``refresh.budget_type`` over all releases.

    ``scope='table'`` labels a row BCA.security when any row of the whole
    table of that budget type (any release, zero amounts included) is
    discretionary, as the published datasets do; ``scope='row'`` tests the
    row's own category instead."""
    if scope not in (TABLE_SCOPE, ROW_SCOPE):
        raise ValueError(f"scope must be 'table' or 'row', not {scope!r}")
    wide = wide_rows_of_type(tables, refresh.budget_type)
    local = local_history(wide, tables.budget_subfunctions)
    gate = any_discretionary(wide) if scope == TABLE_SCOPE else C.is_discretionary()
    return finish_history(local, gate, target_indices(tables, refresh), refresh)


def release_history(tables: BudgetTables, refresh: Refresh = Refresh()) -> DataFrame:
    """The target release's rows of ``account_history``, without reading the
    others' sheets: the range of the release's landing ids, two numbers from
    the manifest, is pushed down to the sheet scan. The table-wide
    discretionary test still covers every release."""
    landings = current_landings(tables.load_batches).where(
        (F.col("base_year") == refresh.target_year) & (F.col("budget_type") == refresh.budget_type)
    )
    first, last = landings.agg(F.min("batch_id"), F.max("batch_id")).first()
    sheets = tables.account_sheets.where(F.col("batch_id").between(first, last))
    wide = wide_rows_of_type(tables.with_landings(sheets, tables.load_batches), refresh.budget_type)
    local = local_history(wide.where(F.col("base_year") == refresh.target_year), tables.budget_subfunctions)
    gate = any_discretionary(wide_rows_of_type(tables, refresh.budget_type))
    return finish_history(local, gate, target_indices(tables, refresh), refresh)


def current_accounts(history: DataFrame, refresh: Refresh = Refresh()) -> DataFrame:
    """The target release's rows of the history, all functions."""
    return history.where(F.col("base_year") == F.lit(refresh.target_year))


def is_defense_projection() -> Column:
    """Defense rows from their release's latest actual year (two years before
    it) onward."""
    return (F.col("national_defense") == C.YES) & (F.col("year_offset") >= -2)


def defense_compilation(history: DataFrame) -> DataFrame:
    """Defense rows of every release, for comparing its projections."""
    return history.where(is_defense_projection())


def account_histories(
    tables: BudgetTables,
    budget_types: tuple[str, ...],
    refresh: Refresh = Refresh(),
) -> DataFrame:
    """Histories of several budget types in one plan (one scan of the
    sheets). The table-wide discretionary test is made per budget type."""
    wide = wide_account_rows(tables.account_sheets, tables.load_batches, tables.sheet_headers)
    wide = wide.where(F.col("budget_type").isin(*budget_types))
    local = local_history(wide, tables.budget_subfunctions)
    gate = F.lit(False)
    for t in budget_types:
        of_type = F.col("budget_type") == F.lit(t)
        gate = F.when(of_type, any_discretionary(wide.where(of_type))).otherwise(gate)
    return finish_history(local, gate, target_indices(tables, refresh), refresh)
