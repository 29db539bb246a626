"""Ready-to-run jobs: each takes a SparkSession and the folder holding the
landed tables (``{folder}/{table}.parquet``) and returns a DataFrame.

The parameters of the yearly refresh are fixed here to the current
publication: target release 2022, index base year 2012, outlays. Library
users who need other settings call the plans with their own ``Refresh``.
Jobs that keep state (incremental stores, snapshots) write below the
session's ``spark.checkpoint.dir``, in a new folder per call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalflow.functions.text import BUDGET_AUTHORITY, OUTLAYS
from fiscalflow.operators import cells as CE
from fiscalflow.operators import classify as C
from fiscalflow.operators import headers as HD
from fiscalflow.operators import landings as L
from fiscalflow.operators import prices as P
from fiscalflow.plans import comparisons as K
from fiscalflow.plans import history as H
from fiscalflow.plans import projections as J
from fiscalflow.plans import quality as Q
from fiscalflow.plans import reports as R
from fiscalflow.plans.crosswalk import account_line_crosswalk as _crosswalk
from fiscalflow.plans.publish import dataset_names
from fiscalflow.plans.publish import publish_full_history as _publish_full
from fiscalflow.plans.publish import publish_release as _publish
from fiscalflow.session import ensure_checkpoint_dir, work_folder
from fiscalflow.sources.snapshot import write_snapshot as _write_snapshot
from fiscalflow.sources.tables import BudgetTables, load_budget_tables
from fiscalflow.streaming import history as IH

REFRESH = H.Refresh(target_year=2022, index_base_year=2012, budget_type=OUTLAYS)
NAMES = dataset_names(REFRESH)


def _t(spark: SparkSession, folder: str) -> BudgetTables:
    return load_budget_tables(spark, folder)


def _deflators(t: BudgetTables) -> DataFrame:
    return P.deflator_history(t.price_sheets, t.index_base_map)


def _history(t: BudgetTables) -> DataFrame:
    return H.account_history(t, REFRESH)


def _current(t: BudgetTables) -> DataFrame:
    return H.release_history(t, REFRESH)


def _published(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Write ``df`` as the dated CSV snapshot ``name`` and return its rows."""
    ensure_checkpoint_dir(spark)
    df = df.checkpoint(eager=True)
    _write_snapshot(df, work_folder(spark, "published"), name)
    return df


# Landings and layouts ---------------------------------------------------

def tag_release(spark: SparkSession, folder: str) -> DataFrame:
    return L.tag_release(_t(spark, folder).load_batches)


def landing_history(spark: SparkSession, folder: str) -> DataFrame:
    return L.landing_history(_t(spark, folder).load_batches)


def landing_delay(spark: SparkSession, folder: str) -> DataFrame:
    """How long after a release's first landing its other files keep coming."""
    return L.landing_delay(_t(spark, folder).load_batches)


def landing_row_count_check(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return L.landing_row_count_check(t.account_sheets, t.load_batches)


def current_sheet_rows(spark: SparkSession, folder: str, store_path: str | None = None) -> DataFrame:
    """Current sheet rows, kept in a chunk-partitioned table that later
    landings update in place; returns the stored table. Name the store of an
    earlier call to apply only what has landed since."""
    t = _t(spark, folder)
    path = store_path or work_folder(spark, "current-sheet-rows")
    IH.update_sheet_rows(spark, t, path)
    return IH.stored_sheet_rows(spark, path)


def duplicate_sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return L.duplicate_sheet_rows(L.current_sheet_rows(t.account_sheets, t.load_batches))


def clean_header_names(spark: SparkSession, folder: str) -> DataFrame:
    return HD.clean_header_names(_t(spark, folder).sheet_headers)


def header_drift_by_release(spark: SparkSession, folder: str) -> DataFrame:
    return HD.header_drift_by_release(_t(spark, folder).sheet_headers)


def account_year_cells(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return CE.account_year_cells(t.account_sheets, t.load_batches, t.sheet_headers)


def unparseable_amount_cells(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return CE.unparseable_amount_cells(t.account_sheets, t.load_batches, t.sheet_headers)


def quarantine_account_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected rows, written to a quarantine table; returns that table."""
    path = work_folder(spark, "quarantine")
    Q.quarantine_account_rows(_t(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def descriptor_null_report(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return Q.descriptor_null_report(CE.wide_account_rows(t.account_sheets, t.load_batches, t.sheet_headers))


def code_padding_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return Q.code_padding_anomalies(_t(spark, folder))


def release_totals_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return Q.release_totals_by_type(_t(spark, folder))


def unmatched_subfunction_codes(spark: SparkSession, folder: str) -> DataFrame:
    return Q.unmatched_subfunction_codes(_t(spark, folder))


def account_name_changes(spark: SparkSession, folder: str) -> DataFrame:
    return Q.account_name_changes(_t(spark, folder))


def account_line_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    return _crosswalk(_t(spark, folder))


def budget_function_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return C.budget_function_lookup(_t(spark, folder).budget_subfunctions)


# Prices -------------------------------------------------------------------

def deflator_history(spark: SparkSession, folder: str) -> DataFrame:
    return _deflators(_t(spark, folder))


def current_deflators(spark: SparkSession, folder: str) -> DataFrame:
    """The target release's price index, also written as CSV."""
    return _published(spark, NAMES["deflators"], P.current_deflators(_deflators(_t(spark, folder)), REFRESH.target_year))


def historical_deflators(spark: SparkSession, folder: str) -> DataFrame:
    """Every release's price index, also written as CSV."""
    deflators = _deflators(_t(spark, folder))
    first, last = deflators.agg(F.min("table_base_year"), F.max("table_base_year")).first()
    return _published(spark, f"omb.tbl.10.1.historical.deflators_FY{first}.to.{last}", P.historical_deflators(deflators))


def real_gdp(spark: SparkSession, folder: str) -> DataFrame:
    """Nominal and real GDP, also written as CSV. Fails before writing if the
    target release's price table lacks its own year."""
    deflators = _deflators(_t(spark, folder))
    P.check_anchor(deflators, REFRESH.target_year)
    return _published(spark, NAMES["gdp"], P.real_gdp(deflators, REFRESH.target_year, REFRESH.index_base_year))


def price_sheet_rejects(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return P.price_sheet_rejects(t.price_sheets, t.index_base_map)


def rebased_index_by_release(spark: SparkSession, folder: str) -> DataFrame:
    return P.rebased_index_by_release(_deflators(_t(spark, folder)))


def gdp_revisions_across_releases(spark: SparkSession, folder: str) -> DataFrame:
    return P.gdp_revisions_across_releases(_deflators(_t(spark, folder)))


# Account history and its outputs ----------------------------------------

def account_history(spark: SparkSession, folder: str) -> DataFrame:
    return _history(_t(spark, folder))


def account_history_budget_authority(spark: SparkSession, folder: str) -> DataFrame:
    return H.account_history(_t(spark, folder), H.Refresh(2022, 2012, BUDGET_AUTHORITY))


def account_history_row_scope(spark: SparkSession, folder: str) -> DataFrame:
    return H.account_history(_t(spark, folder), REFRESH, scope=H.ROW_SCOPE)


def current_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """The target release's accounts, also written as CSV."""
    return _published(spark, NAMES["accounts"], _current(_t(spark, folder)))


def defense_compilation(spark: SparkSession, folder: str) -> DataFrame:
    """Defense projections of all releases, also written as CSV."""
    return _published(spark, NAMES["defense"], H.defense_compilation(_history(_t(spark, folder))))


def publish_full_history(spark: SparkSession, folder: str) -> DataFrame:
    """The histories of all releases, published below the checkpoint folder."""
    return _publish_full(spark, _t(spark, folder), work_folder(spark, "publish"), REFRESH)


def publish_release(spark: SparkSession, folder: str) -> DataFrame:
    """The yearly refresh, published below the checkpoint folder."""
    return _publish(spark, _t(spark, folder), work_folder(spark, "publish"), REFRESH)


def write_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot of the current deflators; returns the snapshot read back as
    text (nulls as NA)."""
    deflators = P.current_deflators(_deflators(_t(spark, folder)), REFRESH.target_year)
    path = _write_snapshot(deflators, work_folder(spark, "snapshot"), "omb.tbl.10.1.deflators.2022")
    return spark.read.option("header", True).csv(path)


def incremental_account_history(spark: SparkSession, folder: str, runs: int = 4, store_path: str | None = None) -> DataFrame:
    """The stored history after applying the landings in ``runs``
    successive incremental runs (split by landing time)."""
    t = _t(spark, folder)
    path = store_path or work_folder(spark, "incremental-history")
    for cut in IH.run_cuts(t.load_batches, runs):
        IH.update_history(spark, t, path, REFRESH, until=cut)
    return IH.stored_history(spark, path, t, REFRESH)


# Reports ------------------------------------------------------------------

def topline_by_release(spark: SparkSession, folder: str) -> DataFrame:
    return R.topline_by_release(_history(_t(spark, folder)))


def function_share_of_total(spark: SparkSession, folder: str) -> DataFrame:
    return R.function_share_of_total(_current(_t(spark, folder)))


def real_growth_by_function(spark: SparkSession, folder: str) -> DataFrame:
    return R.real_growth_by_function(_current(_t(spark, folder)))


def top_accounts_by_real_growth(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_accounts_by_real_growth(_current(_t(spark, folder)))


def account_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    return R.account_lifecycle(_history(_t(spark, folder)))


def new_and_discontinued_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return R.new_and_discontinued_accounts(_history(_t(spark, folder)))


def budget_authority_vs_outlays(spark: SparkSession, folder: str) -> DataFrame:
    return R.budget_authority_vs_outlays(H.packed_account_history(_t(spark, folder), (OUTLAYS, BUDGET_AUTHORITY)))


def on_off_budget_totals(spark: SparkSession, folder: str) -> DataFrame:
    return R.on_off_budget_totals(_history(_t(spark, folder)))


def bca_scope_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return R.bca_scope_comparison(_history(_t(spark, folder)))


def bca_category_totals(spark: SparkSession, folder: str) -> DataFrame:
    return R.bca_category_totals(_history(_t(spark, folder)))


def own_release_deflated_history(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return R.own_release_deflated_history(_history(t), _deflators(t))


def constant_dollars_any_year(spark: SparkSession, folder: str, year: int = 2015) -> DataFrame:
    t = _t(spark, folder)
    return R.constant_dollars_any_year(_current(t), P.current_deflators(_deflators(t), REFRESH.target_year), year)


def totals_by_function_year(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return R.totals_by_function_year(_current(t), C.budget_function_lookup(t.budget_subfunctions))


def agency_totals_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return R.agency_totals_by_year(_current(_t(spark, folder)))


def defense_topline_by_release(spark: SparkSession, folder: str) -> DataFrame:
    return R.defense_topline_by_release(H.defense_compilation(_history(_t(spark, folder))))


def fydp_projection_error(spark: SparkSession, folder: str) -> DataFrame:
    return R.fydp_projection_error(defense_topline_by_release(spark, folder))


def request_enacted_actual(spark: SparkSession, folder: str) -> DataFrame:
    return R.request_enacted_actual(_history(_t(spark, folder)))


def account_revisions_between_releases(spark: SparkSession, folder: str) -> DataFrame:
    return R.account_revisions_between_releases(H.packed_account_history(_t(spark, folder)))


def outlays_share_of_gdp(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    gdp = P.real_gdp(_deflators(t), REFRESH.target_year, REFRESH.index_base_year)
    return R.share_of_gdp(_current(t), gdp, "outlays")


def defense_share_of_gdp(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    gdp = P.real_gdp(_deflators(t), REFRESH.target_year, REFRESH.index_base_year)
    defense = _current(t).where(F.col("national_defense") == C.YES)
    return R.share_of_gdp(defense, gdp, "defense_outlays")


def bea_category_split_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return R.bea_category_split_by_year(_current(_t(spark, folder)))


def approx_distinct_account_lines(spark: SparkSession, folder: str) -> DataFrame:
    both = H.account_histories(_t(spark, folder), (OUTLAYS, BUDGET_AUTHORITY), REFRESH)
    return R.approx_distinct_account_lines(both)


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return R.approx_amount_quantiles(_current(_t(spark, folder)))


def sampled_account_audit(spark: SparkSession, folder: str, seed: int | None = None) -> DataFrame:
    return R.sampled_account_audit(_current(_t(spark, folder)), 0.01, seed)


def defense_share_of_outlays(spark: SparkSession, folder: str) -> DataFrame:
    return R.defense_share_of_outlays(_history(_t(spark, folder)))


# Comparisons of releases and landings ---------------------------------------

def account_history_by_release_year(spark: SparkSession, folder: str) -> DataFrame:
    """Real projections made comparable across releases."""
    t = _t(spark, folder)
    return K.account_history_by_release_year(_history(t), _deflators(t), REFRESH)


def category_deflated_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """What separate deflators for security and other outlays change."""
    t = _t(spark, folder)
    return K.category_deflated_accounts(_history(t), t, REFRESH.target_year)


def chunk_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Where the rows of every file chunk went."""
    return Q.chunk_reconciliation(_t(spark, folder))


def relanding_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Amounts corrected by file chunks that landed again."""
    return K.relanding_corrections(_t(spark, folder))


def recoded_account_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Account lines that live on under other codes."""
    return K.recoded_account_lines(H.packed_account_history(_t(spark, folder)))


def outlay_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How fast each function's budget authority is spent."""
    return K.outlay_rates(H.packed_account_history(_t(spark, folder), (OUTLAYS, BUDGET_AUTHORITY)), REFRESH.target_year)


# Projections across releases ------------------------------------------------

def account_panel(spark: SparkSession, folder: str) -> DataFrame:
    """One continuous outlays series per account, discontinued ones included."""
    return J.account_panel(H.packed_account_history(_t(spark, folder), refresh=REFRESH), REFRESH)


def projection_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Why projected outlays changed since the release before."""
    t = _t(spark, folder)
    return J.projection_change_drivers(H.packed_account_history(t), _deflators(t))


def projection_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Ranges around the target release's projections, from earlier misses."""
    return J.projection_ranges(_history(_t(spark, folder)), REFRESH.target_year)
