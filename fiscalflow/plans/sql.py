"""Reference SQL (DuckDB dialect) stating what the main datasets contain.

The statements run over the landed tables registered as views under their
own names (account_sheets, load_batches, sheet_headers, price_sheets,
budget_subfunctions, index_base_map). They are written independently of the
DataFrame plans and serve as executable specifications in the tests: the
Spark jobs must return the same rows.

Target release 2022, index base year 2012.
"""

from __future__ import annotations

# Shared building blocks --------------------------------------------------

_CURRENT_ROWS = r"""
landing_order AS (
    SELECT batch_id, source_file, chunk,
           row_number() OVER (PARTITION BY source_file, chunk
                              ORDER BY landed_at DESC, batch_id DESC) AS newest
    FROM load_batches
),
current_landings AS (
    SELECT batch_id, source_file, chunk,
           CASE WHEN regexp_matches(source_file, '^BUDGET-[0-9]{4}-DB-[12][.]')
                THEN CAST(substr(source_file, 8, 4) AS INTEGER) END AS base_year,
           CASE WHEN regexp_matches(source_file, '^BUDGET-[0-9]{4}-DB-1[.]') THEN 'budget.authority'
                WHEN regexp_matches(source_file, '^BUDGET-[0-9]{4}-DB-2[.]') THEN 'outlays' END AS budget_type
    FROM landing_order WHERE newest = 1
),
current_rows AS (
    SELECT s.batch_id, s.sheet_row, l.source_file, l.chunk, l.base_year, l.budget_type, s.cells
    FROM account_sheets s JOIN current_landings l USING (batch_id)
)"""

_CLEAN_NAMES = r"""
base_names AS (
    SELECT source_file, col_no, header,
           CASE WHEN regexp_matches(b, '^[0-9]') THEN 'x' || b ELSE b END AS base_name
    FROM (SELECT *, regexp_replace(regexp_replace(lower(header), '[^a-z0-9]+', '_', 'g'), '^_|_$', '', 'g') AS b
          FROM sheet_headers)
),
clean_names AS (
    SELECT source_file, col_no, header,
           CASE WHEN n = 1 THEN base_name ELSE base_name || '_' || CAST(n AS VARCHAR) END AS clean_name
    FROM (SELECT *, row_number() OVER (PARTITION BY source_file, base_name ORDER BY col_no) AS n FROM base_names)
)"""

_DESCRIPTORS = (
    "agency_code",
    "agency_name",
    "bureau_code",
    "bureau_name",
    "account_code",
    "account_name",
    "treasury_agency_code",
    "subfunction_code",
    "subfunction_title",
    "bea_category",
    "grant_non_grant_split",
    "on_or_off_budget",
)

_AMOUNT = r"'-?(?:\d[\d,]*(?:\.\d*)?|\.\d+)(?:[eE][-+]?\d+)?'"


def _pad(expr: str) -> str:
    return f"CASE WHEN length({expr}) < 3 THEN lpad({expr}, 3, '0') ELSE {expr} END"


_LAYOUT = (
    "\nfile_positions AS (\n    SELECT source_file,\n"
    + ",\n".join(f"        min(col_no) FILTER (WHERE clean_name = '{d}') AS p_{d}" for d in _DESCRIPTORS)
    + "\n    FROM clean_names GROUP BY source_file\n),\n"
    + "year_positions AS (\n"
    + "    SELECT source_file, col_no, CAST(header AS INTEGER) AS fy\n"
    + "    FROM sheet_headers WHERE regexp_full_match(header, '[0-9]{4}')\n),\n"
    + "wide_rows AS (\n    SELECT r.batch_id, r.sheet_row, r.source_file, r.chunk, r.base_year, r.budget_type, r.cells,\n"
    + ",\n".join(f"        r.cells[p.p_{d}] AS {d}" for d in _DESCRIPTORS)
    + "\n    FROM current_rows r JOIN file_positions p USING (source_file)\n),\n"
    + "account_year_cells AS (\n    SELECT w.batch_id, w.sheet_row, w.source_file, w.base_year, w.budget_type,\n"
    + ",\n".join(
        (f"        {_pad('w.subfunction_code')} AS subfunction_code" if d == "subfunction_code" else f"        w.{d}")
        for d in _DESCRIPTORS
    )
    + ",\n        y.fy,\n        w.cells[y.col_no] AS cell,\n"
    + f"        coalesce(TRY_CAST(replace(nullif(regexp_extract(w.cells[y.col_no], {_AMOUNT}, 0), ''), ',', '') AS DOUBLE)"
    + " * CAST(1000 AS DOUBLE), CAST(0 AS DOUBLE)) AS amount\n"
    + "    FROM wide_rows w JOIN year_positions y USING (source_file)\n)"
)

_PRICES = r"""
price_rows AS (
    SELECT p.source_file, p.sheet_row,
           CASE WHEN regexp_matches(p.source_file, '^[0-9]{4}') THEN CAST(substr(p.source_file, 1, 4) AS INTEGER) END
               AS table_base_year,
           p.cells[1] AS a, p.cells[2] AS b, p.cells[3] AS c
    FROM price_sheets p
),
price_labelled AS (
    SELECT r.*, m.index_base_year,
           CASE WHEN regexp_full_match(regexp_replace(r.a, '^([0-9]*)[^0-9].+', '\1'), '[0-9]+\s*')
                THEN TRY_CAST(trim(regexp_replace(r.a, '^([0-9]*)[^0-9].+', '\1')) AS INTEGER) END AS fy
    FROM price_rows r LEFT JOIN index_base_map m USING (table_base_year)
),
deflator_history AS (
    SELECT table_base_year, fy,
           CASE WHEN regexp_full_match(b, '\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*')
                THEN TRY_CAST(trim(b) AS DOUBLE) * CAST(1e9 AS DOUBLE) END AS amount_gdp,
           CASE WHEN regexp_full_match(c, '\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*')
                THEN TRY_CAST(trim(c) AS DOUBLE) END AS "index",
           index_base_year
    FROM price_labelled
    WHERE a IS NOT NULL AND c IS NOT NULL AND a <> 'TQ' AND table_base_year IS NOT NULL AND fy IS NOT NULL
      AND b IS NOT NULL AND index_base_year IS NOT NULL
),
real_gdp AS (
    SELECT fy, amount_gdp,
           "index" AS deflator_index_gdp_2012,
           CASE WHEN anchor <> 0 THEN "index" / anchor END AS deflator_index_gdp_2022
    FROM deflator_history,
         (SELECT max("index") AS anchor FROM deflator_history WHERE table_base_year = 2022 AND fy = 2022)
    WHERE table_base_year = 2022
)"""


def _with(*blocks: str) -> str:
    return "WITH" + ",".join(blocks) + "\n"


_HISTORY_BODY = r"""
classified AS (
    SELECT c.*, f.function_code, f.function_title, c.fy - c.base_year AS year_offset
    FROM account_year_cells c
    LEFT JOIN (SELECT {pad_fn} AS function_code, function_title, {pad_sub} AS subfunction_code
               FROM budget_subfunctions) f USING (subfunction_code)
    WHERE c.budget_type IN ({budget_types}) AND c.amount <> 0
),
gate AS (
    SELECT budget_type, bool_or(coalesce(bea_category = 'Discretionary', false)) AS any_discretionary
    FROM account_year_cells GROUP BY budget_type
),
history AS (
    SELECT budget_type, base_year, function_code, function_title, subfunction_code, subfunction_title,
           agency_code, agency_name, bureau_code, bureau_name, account_code, account_name,
           treasury_agency_code, bea_category, on_or_off_budget, year_offset,
           CASE WHEN year_offset = 0 THEN 'PBR' WHEN year_offset = -1 THEN 'enacted'
                WHEN year_offset < -1 THEN 'actual' WHEN year_offset > 0 THEN 'FYDP' END AS enacted_category,
           CASE WHEN function_code = '050' THEN 'yes' ELSE 'no' END AS national_defense,
           CASE WHEN bea_category = 'Discretionary' AND function_code = '050' THEN 'BCA.defense'
                ELSE 'BCA.non.defense' END AS bca_revised_category,
           CASE WHEN {gate} AND (agency_code IN ('007', '024', '029')
                     OR bureau_name = 'National Nuclear Security Administration'
                     OR account_name = 'Intelligence Community Management Account'
                     OR function_code = '150')
                THEN 'BCA.security' ELSE 'BCA.non.security' END AS bca_original_category,
           fy, amount, grant_non_grant_split,
           g.deflator_index_gdp_2012, g.deflator_index_gdp_2022,
           CASE WHEN g.deflator_index_gdp_2012 <> 0 THEN amount / g.deflator_index_gdp_2012 END
               AS amount_deflated_gdp_2012,
           CASE WHEN g.deflator_index_gdp_2022 <> 0 THEN amount / g.deflator_index_gdp_2022 END
               AS amount_deflated_gdp_2022
    FROM classified LEFT JOIN gate USING (budget_type) LEFT JOIN real_gdp g USING (fy)
)"""


def _history_sql(budget_types: tuple[str, ...] = ("outlays",), scope: str = "table") -> str:
    gate = "coalesce(gate.any_discretionary, false)" if scope == "table" else "coalesce(bea_category = 'Discretionary', false)"
    body = _HISTORY_BODY.format(
        budget_types=", ".join(f"'{t}'" for t in budget_types),
        gate=gate,
        pad_fn=_pad("function_code"),
        pad_sub=_pad("subfunction_code"),
    )
    return _with(_CURRENT_ROWS, _CLEAN_NAMES, _LAYOUT, _PRICES, body)


_HISTORY_PREFIX = _history_sql()

# Queries -----------------------------------------------------------------

TAG_RELEASE_SQL = _with(_CURRENT_ROWS) + r"""
SELECT batch_id, source_file,
       CASE WHEN regexp_matches(source_file, '^BUDGET-[0-9]{4}-DB-[12][.]')
            THEN CAST(substr(source_file, 8, 4) AS INTEGER) END AS base_year,
       CASE WHEN regexp_matches(source_file, '^BUDGET-[0-9]{4}-DB-1[.]') THEN 'budget.authority'
            WHEN regexp_matches(source_file, '^BUDGET-[0-9]{4}-DB-2[.]') THEN 'outlays' END AS budget_type
FROM load_batches"""

CLEAN_HEADER_NAMES_SQL = _with(_CLEAN_NAMES) + "SELECT source_file, col_no, header, clean_name FROM clean_names"

CURRENT_SHEET_ROWS_SQL = _with(_CURRENT_ROWS) + "SELECT batch_id, sheet_row, source_file, chunk, cells FROM current_rows"

ACCOUNT_YEAR_CELLS_SQL = _with(_CURRENT_ROWS, _CLEAN_NAMES, _LAYOUT) + (
    "SELECT base_year, budget_type, " + ", ".join(_DESCRIPTORS) + ", fy, amount FROM account_year_cells"
)

DEFLATOR_HISTORY_SQL = _with(_PRICES) + "SELECT * FROM deflator_history"

CURRENT_DEFLATORS_SQL = _with(_PRICES) + (
    'SELECT table_base_year, fy, "index", index_base_year FROM deflator_history WHERE table_base_year = 2022'
)

HISTORICAL_DEFLATORS_SQL = _with(_PRICES) + 'SELECT table_base_year, fy, "index", index_base_year FROM deflator_history'

REAL_GDP_SQL = _with(_PRICES) + r"""
SELECT fy, amount_gdp, deflator_index_gdp_2012, deflator_index_gdp_2022,
       CASE WHEN deflator_index_gdp_2012 <> 0 THEN amount_gdp / deflator_index_gdp_2012 END AS amount_deflated_gdp_2012,
       CASE WHEN deflator_index_gdp_2022 <> 0 THEN amount_gdp / deflator_index_gdp_2022 END AS amount_deflated_gdp_2022
FROM real_gdp"""

ACCOUNT_HISTORY_SQL = _HISTORY_PREFIX + "SELECT * FROM history"

ACCOUNT_HISTORY_BUDGET_AUTHORITY_SQL = _history_sql(("budget.authority",)) + "SELECT * FROM history"

ACCOUNT_HISTORY_ROW_SCOPE_SQL = _history_sql(scope="row") + "SELECT * FROM history"

CURRENT_ACCOUNTS_SQL = _HISTORY_PREFIX + "SELECT * FROM history WHERE base_year = 2022"

DEFENSE_COMPILATION_SQL = _HISTORY_PREFIX + (
    "SELECT * FROM history WHERE national_defense = 'yes' AND year_offset >= -2"
)

# Reports over the history -------------------------------------------------

_LINE = "agency_code, bureau_code, account_code, subfunction_code, bea_category, on_or_off_budget"
_LINE_EQ = " AND ".join(
    f"a.{c} IS NOT DISTINCT FROM b.{c}"
    for c in ("agency_code", "bureau_code", "account_code", "subfunction_code", "bea_category", "on_or_off_budget")
)
_CURRENT = "(SELECT * FROM history WHERE base_year = 2022)"
_BOTH_PREFIX = _history_sql(("outlays", "budget.authority"))

TOPLINE_BY_RELEASE_SQL = _HISTORY_PREFIX + """
SELECT base_year, fy, CAST(fy - base_year AS INTEGER) AS year_offset, sum(amount) AS amount,
       sum(amount_deflated_gdp_2022) AS amount_deflated_gdp_2022, count(*) AS "rows"
FROM history GROUP BY base_year, fy"""

FUNCTION_SHARE_OF_TOTAL_SQL = _HISTORY_PREFIX + f"""
SELECT fy, function_code, amount,
       CASE WHEN sum(amount) OVER (PARTITION BY fy) <> 0 THEN amount / sum(amount) OVER (PARTITION BY fy) END AS share
FROM (SELECT fy, function_code, sum(amount) AS amount FROM {_CURRENT} GROUP BY fy, function_code)"""

BEA_CATEGORY_SPLIT_BY_YEAR_SQL = _HISTORY_PREFIX + f"""
SELECT fy, bea_category, amount,
       CASE WHEN sum(amount) OVER (PARTITION BY fy) <> 0 THEN amount / sum(amount) OVER (PARTITION BY fy) END AS share
FROM (SELECT fy, bea_category, sum(amount) AS amount FROM {_CURRENT} GROUP BY fy, bea_category)"""

REAL_GROWTH_BY_FUNCTION_SQL = _HISTORY_PREFIX + f""",
per AS (SELECT function_code, fy, sum(amount_deflated_gdp_2022) AS "real" FROM {_CURRENT} GROUP BY function_code, fy)
SELECT a.function_code, a.fy, a."real", b."real" AS previous_real,
       CASE WHEN b."real" <> 0 THEN a."real" / b."real" - 1 END AS growth
FROM per a LEFT JOIN per b ON a.function_code IS NOT DISTINCT FROM b.function_code AND b.fy = a.fy - 1"""

TOP_ACCOUNTS_BY_REAL_GROWTH_SQL = _HISTORY_PREFIX + f""",
per AS (
    SELECT {_LINE},
           sum(amount_deflated_gdp_2022) FILTER (WHERE fy = 2021) AS r0,
           sum(amount_deflated_gdp_2022) FILTER (WHERE fy = 2026) AS r1
    FROM {_CURRENT} GROUP BY {_LINE}
),
ranked AS (
    SELECT *, r1 / r0 - 1 AS growth FROM per WHERE r0 IS NOT NULL AND r1 IS NOT NULL AND r0 > 0
)
SELECT CAST(row_number() OVER (ORDER BY growth DESC, agency_code ASC NULLS FIRST, bureau_code ASC NULLS FIRST,
           account_code ASC NULLS FIRST, subfunction_code ASC NULLS FIRST, bea_category ASC NULLS FIRST,
           on_or_off_budget ASC NULLS FIRST) AS INTEGER) AS "rank",
       {_LINE}, r0, r1, growth
FROM ranked QUALIFY "rank" <= 100"""

ACCOUNT_LIFECYCLE_SQL = _HISTORY_PREFIX + f"""
SELECT {_LINE}, min(fy) AS first_fy, max(fy) AS last_fy, count(DISTINCT base_year) AS releases,
       min(base_year) AS first_release, max(base_year) AS last_release, sum(amount) AS amount
FROM history GROUP BY {_LINE}"""

NEW_AND_DISCONTINUED_ACCOUNTS_SQL = _HISTORY_PREFIX + f""",
lines AS (SELECT DISTINCT base_year, {_LINE} FROM history)
SELECT a.base_year, 'new' AS status, a.agency_code, a.bureau_code, a.account_code, a.subfunction_code,
       a.bea_category, a.on_or_off_budget
FROM lines a WHERE a.base_year BETWEEN 2009 AND 2022
  AND NOT EXISTS (SELECT 1 FROM lines b WHERE b.base_year = a.base_year - 1 AND {_LINE_EQ})
UNION ALL
SELECT a.base_year + 1 AS base_year, 'dropped' AS status, a.agency_code, a.bureau_code, a.account_code,
       a.subfunction_code, a.bea_category, a.on_or_off_budget
FROM lines a WHERE a.base_year + 1 BETWEEN 2009 AND 2022
  AND NOT EXISTS (SELECT 1 FROM lines b WHERE b.base_year = a.base_year + 1 AND {_LINE_EQ})"""

BUDGET_AUTHORITY_VS_OUTLAYS_SQL = _BOTH_PREFIX + f"""
SELECT {_LINE}, base_year, fy, budget_authority, outlays,
       CASE WHEN budget_authority <> 0 THEN outlays / budget_authority END AS spendout
FROM (SELECT {_LINE}, base_year, fy,
             sum(amount) FILTER (WHERE budget_type = 'budget.authority') AS budget_authority,
             sum(amount) FILTER (WHERE budget_type = 'outlays') AS outlays
      FROM history GROUP BY {_LINE}, base_year, fy)"""

ON_OFF_BUDGET_TOTALS_SQL = _HISTORY_PREFIX + """
SELECT base_year, fy, on_or_off_budget, sum(amount) AS amount, count(*) AS "rows"
FROM history GROUP BY base_year, fy, on_or_off_budget"""

BCA_CATEGORY_TOTALS_SQL = _HISTORY_PREFIX + """
SELECT base_year, fy, bca_original_category, bca_revised_category, sum(amount) AS amount,
       sum(amount_deflated_gdp_2022) AS amount_deflated_gdp_2022, count(*) AS "rows"
FROM history GROUP BY base_year, fy, bca_original_category, bca_revised_category"""

BCA_SCOPE_COMPARISON_SQL = _HISTORY_PREFIX + """
SELECT base_year, count(*) AS "rows",
       count(*) FILTER (WHERE bca_original_category = 'BCA.security') AS security_table_scope,
       count(*) FILTER (WHERE bea_category = 'Discretionary' AND (agency_code IN ('007', '024', '029')
                        OR bureau_name = 'National Nuclear Security Administration'
                        OR account_name = 'Intelligence Community Management Account'
                        OR function_code = '150')) AS security_row_scope,
       count(*) FILTER (WHERE bca_revised_category = 'BCA.defense') AS defense
FROM history GROUP BY base_year"""

TOTALS_BY_FUNCTION_YEAR_SQL = _HISTORY_PREFIX + f"""
SELECT p.function_code, p.fy, t.function_title, p.amount, p.amount_deflated_gdp_2022, p."rows"
FROM (SELECT function_code, fy, sum(amount) AS amount, sum(amount_deflated_gdp_2022) AS amount_deflated_gdp_2022,
             count(*) AS "rows" FROM {_CURRENT} GROUP BY function_code, fy) p
LEFT JOIN (SELECT {_pad("function_code")} AS function_code, min(function_title) AS function_title
           FROM budget_subfunctions GROUP BY 1) t USING (function_code)"""

AGENCY_TOTALS_BY_YEAR_SQL = _HISTORY_PREFIX + f"""
SELECT agency_code, fy, sum(amount) AS amount, sum(amount_deflated_gdp_2022) AS amount_deflated_gdp_2022,
       count(*) AS "rows"
FROM {_CURRENT} GROUP BY agency_code, fy"""

DEFENSE_TOPLINE_BY_RELEASE_SQL = _HISTORY_PREFIX + """
SELECT base_year, fy, CAST(fy - base_year AS INTEGER) AS year_offset,
       CASE WHEN fy = base_year THEN 'PBR' WHEN fy - base_year = -1 THEN 'enacted'
            WHEN fy - base_year < -1 THEN 'actual' ELSE 'FYDP' END AS enacted_category,
       sum(amount) AS amount, sum(amount_deflated_gdp_2022) AS amount_deflated_gdp_2022, count(*) AS "rows"
FROM history WHERE national_defense = 'yes' AND year_offset >= -2 GROUP BY base_year, fy"""

FYDP_PROJECTION_ERROR_SQL = _HISTORY_PREFIX + """,
t AS (SELECT base_year, fy, sum(amount_deflated_gdp_2022) AS total
      FROM history WHERE national_defense = 'yes' AND year_offset >= -2 GROUP BY base_year, fy)
SELECT p.base_year, p.fy, p.total AS projected, a.total AS actual, p.total - a.total AS error,
       CASE WHEN a.total <> 0 THEN (p.total - a.total) / a.total END AS error_pct
FROM t p JOIN t a ON a.fy = p.fy AND a.base_year = p.fy + 2
WHERE p.fy >= p.base_year AND p.total IS NOT NULL AND a.total IS NOT NULL"""

REQUEST_ENACTED_ACTUAL_SQL = _HISTORY_PREFIX + f"""
SELECT {_LINE}, fy, request, enacted, actual, enacted - request AS enacted_change, actual - enacted AS actual_change
FROM (SELECT {_LINE}, fy,
             sum(amount) FILTER (WHERE base_year = fy) AS request,
             sum(amount) FILTER (WHERE base_year = fy + 1) AS enacted,
             sum(amount) FILTER (WHERE base_year = fy + 2) AS actual
      FROM history WHERE base_year - fy BETWEEN 0 AND 2 GROUP BY {_LINE}, fy)"""

ACCOUNT_REVISIONS_BETWEEN_RELEASES_SQL = _HISTORY_PREFIX + f""",
per AS (SELECT {_LINE}, base_year, fy, sum(amount) AS amount FROM history GROUP BY {_LINE}, base_year, fy)
SELECT a.agency_code, a.bureau_code, a.account_code, a.subfunction_code, a.bea_category, a.on_or_off_budget,
       a.base_year, a.fy, a.amount, b.amount AS previous_amount, a.amount - b.amount AS revision
FROM per a LEFT JOIN per b ON {_LINE_EQ} AND b.fy = a.fy AND b.base_year = a.base_year - 1"""

OUTLAYS_SHARE_OF_GDP_SQL = _HISTORY_PREFIX + f""",
g AS (SELECT fy, CASE WHEN count(*) = 1 THEN max(amount_gdp) END AS gdp FROM real_gdp GROUP BY fy)
SELECT p.fy, p.outlays, g.gdp, CASE WHEN g.gdp <> 0 THEN p.outlays / g.gdp END AS share
FROM (SELECT fy, sum(amount) AS outlays FROM {_CURRENT} GROUP BY fy) p LEFT JOIN g USING (fy)"""

DEFENSE_SHARE_OF_GDP_SQL = _HISTORY_PREFIX + f""",
g AS (SELECT fy, CASE WHEN count(*) = 1 THEN max(amount_gdp) END AS gdp FROM real_gdp GROUP BY fy)
SELECT p.fy, p.defense_outlays, g.gdp, CASE WHEN g.gdp <> 0 THEN p.defense_outlays / g.gdp END AS share
FROM (SELECT fy, sum(amount) AS defense_outlays FROM {_CURRENT} WHERE national_defense = 'yes' GROUP BY fy) p
LEFT JOIN g USING (fy)"""

OWN_RELEASE_DEFLATED_HISTORY_SQL = _HISTORY_PREFIX + """,
own AS (SELECT table_base_year AS base_year, fy,
               CASE WHEN count(*) = 1 THEN max("index") END AS deflator_index_own,
               CASE WHEN count(*) = 1 THEN max(index_base_year) END AS index_base_year_own
        FROM deflator_history GROUP BY table_base_year, fy)
SELECT budget_type, base_year, agency_code, bureau_code, account_code, subfunction_code, bea_category, fy, amount,
       deflator_index_own, index_base_year_own,
       CASE WHEN deflator_index_own <> 0 THEN amount / deflator_index_own END AS amount_deflated_own
FROM history LEFT JOIN own USING (base_year, fy)"""

CONSTANT_DOLLARS_ANY_YEAR_SQL = _HISTORY_PREFIX + f""",
idx AS (SELECT fy, CASE WHEN count(*) = 1 THEN max("index") END AS ix
        FROM deflator_history WHERE table_base_year = 2022 GROUP BY fy)
SELECT {_LINE}, c.fy, c.amount,
       CASE WHEN i.ix <> 0 THEN c.amount * ((SELECT ix FROM idx WHERE fy = 2015) / i.ix) END AS amount_deflated_gdp_y
FROM {_CURRENT} c LEFT JOIN idx i USING (fy)"""

# Landings, layouts and price tables ---------------------------------------

LANDING_HISTORY_SQL = """
SELECT batch_id, source_file, chunk, landed_at,
       CAST(row_number() OVER (PARTITION BY source_file, chunk ORDER BY landed_at, batch_id) AS INTEGER) AS landing_no,
       CAST(count(*) OVER (PARTITION BY source_file, chunk) AS INTEGER) AS landings,
       row_number() OVER (PARTITION BY source_file, chunk ORDER BY landed_at, batch_id)
           = count(*) OVER (PARTITION BY source_file, chunk) AS "current"
FROM load_batches"""

LANDING_ROW_COUNT_CHECK_SQL = _with(_CURRENT_ROWS) + """
SELECT b.batch_id, b.source_file, b.chunk, b.declared_rows, coalesce(n.actual_rows, 0) AS actual_rows,
       b.declared_rows = coalesce(n.actual_rows, 0) AS matches,
       b.batch_id IN (SELECT batch_id FROM current_landings) AS "current"
FROM load_batches b
LEFT JOIN (SELECT batch_id, count(*) AS actual_rows FROM account_sheets GROUP BY batch_id) n USING (batch_id)"""

DUPLICATE_SHEET_ROWS_SQL = _with(_CURRENT_ROWS) + """
SELECT batch_id, sheet_row, count(*) AS copies, count(DISTINCT to_json(cells)) = 1 AS identical
FROM current_rows GROUP BY batch_id, sheet_row HAVING count(*) > 1"""

BUDGET_FUNCTION_LOOKUP_SQL = f"""
SELECT {_pad("function_code")} AS function_code, function_title, {_pad("subfunction_code")} AS subfunction_code
FROM budget_subfunctions"""

PRICE_SHEET_REJECTS_SQL = _with(_PRICES) + """
SELECT source_file, sheet_row,
       CASE WHEN a IS NULL THEN 'no_label' WHEN c IS NULL THEN 'no_index' WHEN a = 'TQ' THEN 'tq'
            WHEN fy IS NULL THEN 'bad_year' WHEN index_base_year IS NULL THEN 'no_base_year'
            WHEN b IS NULL THEN 'no_gdp' END AS reason
FROM price_labelled
WHERE a IS NULL OR c IS NULL OR a = 'TQ' OR fy IS NULL OR index_base_year IS NULL OR b IS NULL"""

REBASED_INDEX_BY_RELEASE_SQL = _with(_PRICES) + """,
anchors AS (SELECT table_base_year, CASE WHEN count(*) = 1 THEN max("index") END AS anchor
            FROM deflator_history WHERE fy = table_base_year GROUP BY table_base_year)
SELECT d.table_base_year, d.fy, d."index", d.index_base_year,
       CASE WHEN a.anchor <> 0 THEN d."index" / a.anchor END AS index_rebased
FROM deflator_history d LEFT JOIN anchors a USING (table_base_year)"""

GDP_REVISIONS_ACROSS_RELEASES_SQL = _with(_PRICES) + """,
per AS (SELECT fy, table_base_year, avg(amount_gdp) AS amount_gdp FROM deflator_history
        WHERE amount_gdp IS NOT NULL GROUP BY fy, table_base_year),
prev AS (SELECT *, lag(table_base_year) OVER w AS previous_release, lag(amount_gdp) OVER w AS previous_amount_gdp
         FROM per WINDOW w AS (PARTITION BY fy ORDER BY table_base_year))
SELECT fy, table_base_year, amount_gdp, previous_release, previous_amount_gdp,
       amount_gdp - previous_amount_gdp AS revision,
       CASE WHEN previous_amount_gdp <> 0 THEN (amount_gdp - previous_amount_gdp) / previous_amount_gdp END
           AS revision_pct
FROM prev"""

HEADER_DRIFT_BY_RELEASE_SQL = _with(_CLEAN_NAMES) + """
SELECT source_file,
       CASE WHEN regexp_matches(source_file, '^BUDGET-[0-9]{4}-DB-[12][.]')
            THEN CAST(substr(source_file, 8, 4) AS INTEGER) END AS base_year,
       CASE WHEN regexp_matches(source_file, '^BUDGET-[0-9]{4}-DB-1[.]') THEN 'budget.authority'
            WHEN regexp_matches(source_file, '^BUDGET-[0-9]{4}-DB-2[.]') THEN 'outlays' END AS budget_type,
       min(TRY_CAST(header AS INTEGER)) FILTER (WHERE regexp_full_match(header, '[0-9]{4}')) AS first_fy,
       max(TRY_CAST(header AS INTEGER)) FILTER (WHERE regexp_full_match(header, '[0-9]{4}')) AS last_fy,
       CAST(count(*) FILTER (WHERE regexp_full_match(header, '[0-9]{4}')) AS INTEGER) AS year_columns,
       bool_or(header = 'TQ') AS has_tq,
       coalesce(list(clean_name ORDER BY col_no) FILTER (WHERE NOT regexp_full_match(header, '[0-9]{4}')
                                                        AND header <> 'TQ'), []) AS descriptors
FROM clean_names GROUP BY source_file"""

UNPARSEABLE_AMOUNT_CELLS_SQL = _with(_CURRENT_ROWS, _CLEAN_NAMES, _LAYOUT) + f"""
SELECT DISTINCT ON (batch_id, sheet_row, fy) batch_id, sheet_row, source_file, fy, cell AS cell_text
FROM account_year_cells
WHERE cell IS NOT NULL AND NOT regexp_full_match(cell, '\\s*') AND NOT regexp_matches(cell, {_AMOUNT})"""

RELEASE_TOTALS_BY_TYPE_SQL = _with(_CURRENT_ROWS, _CLEAN_NAMES, _LAYOUT) + """
SELECT budget_type, base_year, count(*) AS "rows", count(*) FILTER (WHERE amount <> 0) AS nonzero_rows,
       count(DISTINCT (batch_id, sheet_row)) AS sheet_rows, sum(amount) AS amount
FROM account_year_cells GROUP BY budget_type, base_year"""

UNMATCHED_SUBFUNCTION_CODES_SQL = _with(_CURRENT_ROWS, _CLEAN_NAMES, _LAYOUT) + f"""
SELECT budget_type, subfunction_code, count(*) AS "rows", count(DISTINCT base_year) AS releases,
       min(base_year) AS first_release, max(base_year) AS last_release, sum(amount) AS amount
FROM account_year_cells
WHERE amount <> 0 AND (subfunction_code IS NULL OR subfunction_code NOT IN
      (SELECT {_pad("subfunction_code")} FROM budget_subfunctions WHERE subfunction_code IS NOT NULL))
GROUP BY budget_type, subfunction_code"""

ACCOUNT_NAME_CHANGES_SQL = _with(_CURRENT_ROWS, _CLEAN_NAMES, _LAYOUT) + """
SELECT agency_code, bureau_code, account_code, count(DISTINCT account_name) AS name_count,
       list_sort(list(DISTINCT account_name) FILTER (WHERE account_name IS NOT NULL)) AS names,
       min(base_year) AS first_release, max(base_year) AS last_release
FROM account_year_cells GROUP BY agency_code, bureau_code, account_code
HAVING count(DISTINCT account_name) > 1"""

DESCRIPTOR_NULL_REPORT_SQL = _with(_CURRENT_ROWS, _CLEAN_NAMES, _LAYOUT) + (
    "SELECT base_year, budget_type, column_name, count(*) AS \"rows\",\n"
    "       count(*) FILTER (WHERE v IS NULL OR regexp_full_match(v, '\\s*')) AS empty_cells\n"
    "FROM (\n"
    + "\nUNION ALL\n".join(
        f"    SELECT base_year, budget_type, '{d}' AS column_name, {d} AS v FROM wide_rows" for d in _DESCRIPTORS
    )
    + "\n) GROUP BY base_year, budget_type, column_name"
)

CODE_PADDING_ANOMALIES_SQL = _with(_CURRENT_ROWS, _CLEAN_NAMES) + """,
code_columns AS (
    SELECT source_file, clean_name AS column_name, col_no,
           CASE WHEN clean_name = 'bureau_code' THEN 2 ELSE 3 END AS width
    FROM clean_names WHERE clean_name IN ('agency_code', 'bureau_code', 'subfunction_code')
)
SELECT k.source_file, k.column_name, count(r.cells[k.col_no]) AS cells,
       count(*) FILTER (WHERE length(r.cells[k.col_no]) < k.width) AS short_cells
FROM current_rows r JOIN code_columns k USING (source_file)
GROUP BY k.source_file, k.column_name"""

QUARANTINE_ACCOUNT_ROWS_SQL = _with(_CURRENT_ROWS, _CLEAN_NAMES) + """,
layouts AS (SELECT source_file, max(col_no) AS n_columns,
                   min(col_no) FILTER (WHERE clean_name = 'account_code') AS account_pos
            FROM clean_names GROUP BY source_file),
candidates AS (
    SELECT s.batch_id, s.sheet_row, s.cells, b.source_file
    FROM account_sheets s LEFT JOIN load_batches b USING (batch_id)
    WHERE b.batch_id IS NULL OR s.batch_id IN (SELECT batch_id FROM current_landings)
)
SELECT * FROM (
    SELECT c.batch_id, c.sheet_row,
           CASE WHEN c.source_file IS NULL THEN 'no_manifest'
                WHEN NOT regexp_matches(c.source_file, '^BUDGET-[0-9]{4}-DB-[12][.]') THEN 'bad_file_name'
                WHEN l.source_file IS NULL THEN 'no_header'
                WHEN len(c.cells) > l.n_columns THEN 'too_many_cells'
                WHEN c.cells[l.account_pos] IS NULL OR regexp_full_match(c.cells[l.account_pos], '\\s*')
                    THEN 'no_account_code' END AS reason,
           c.cells
    FROM candidates c LEFT JOIN layouts l USING (source_file)
) WHERE reason IS NOT NULL"""

DEFENSE_SHARE_OF_OUTLAYS_SQL = _HISTORY_PREFIX + """
SELECT base_year, fy, outlays, defense_outlays,
       CASE WHEN outlays <> 0 THEN defense_outlays / outlays END AS share
FROM (SELECT base_year, fy, sum(amount) AS outlays,
             coalesce(sum(amount) FILTER (WHERE national_defense = 'yes'), 0) AS defense_outlays
      FROM history GROUP BY base_year, fy)"""
