"""Every job with a reference statement returns the same bag of rows as
that statement run by DuckDB over the same landed tables."""

import pytest

from fiscalflow import jobs
from fiscalflow.plans import sql
from frames import assert_same_bag

CHECKED = [
    "tag_release", "clean_header_names", "current_sheet_rows", "account_year_cells", "deflator_history",
    "current_deflators", "historical_deflators", "real_gdp", "account_history", "account_history_budget_authority",
    "account_history_row_scope", "current_accounts", "defense_compilation", "topline_by_release",
    "function_share_of_total", "bea_category_split_by_year", "real_growth_by_function", "top_accounts_by_real_growth",
    "account_lifecycle", "new_and_discontinued_accounts", "budget_authority_vs_outlays", "on_off_budget_totals",
    "bca_category_totals", "bca_scope_comparison", "totals_by_function_year", "agency_totals_by_year",
    "defense_topline_by_release", "fydp_projection_error", "request_enacted_actual",
    "account_revisions_between_releases", "outlays_share_of_gdp", "defense_share_of_gdp",
    "own_release_deflated_history", "constant_dollars_any_year", "landing_history", "landing_row_count_check",
    "duplicate_sheet_rows", "budget_function_lookup", "price_sheet_rejects", "rebased_index_by_release",
    "gdp_revisions_across_releases", "header_drift_by_release", "unparseable_amount_cells", "release_totals_by_type",
    "unmatched_subfunction_codes", "account_name_changes", "descriptor_null_report", "code_padding_anomalies",
    "quarantine_account_rows", "defense_share_of_outlays",
]

# The odd table set (nulls, repeated rows and keys) runs the core chain.
ODD = ["current_sheet_rows", "account_year_cells", "account_history", "duplicate_sheet_rows",
       "quarantine_account_rows", "account_lifecycle", "budget_authority_vs_outlays", "account_name_changes"]


@pytest.mark.parametrize("name", CHECKED)
def test_matches_reference_sql(spark, small, name):
    assert_same_bag(getattr(jobs, name)(spark, small), getattr(sql, f"{name.upper()}_SQL"), small)


@pytest.mark.parametrize("name", ODD)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_same_bag(getattr(jobs, name)(spark, odd), getattr(sql, f"{name.upper()}_SQL"), odd)
