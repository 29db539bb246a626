"""Reports over the account history and the target release.

Every report is a grouped aggregate: Spark pre-aggregates inside each task
before the shuffle, so even a key that holds a large share of the rows
(agency 007 holds about a tenth) reaches the reducers as one partial row
per task. Windows only run over already-aggregated rows whose partitions
are bounded by the number of releases, years or functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fiscalflow.operators import classify as C
from fiscalflow.operators.prices import unique_by
from fiscalflow.plans.series import LINE_KEY, amounts_by_type, line_releases

REAL = "amount_deflated_gdp_2022"


def _sum(c: str) -> Column:
    """Sum of non-null values; null when all are null (Spark's sum)."""
    return F.sum(c)


def _rows() -> Column:
    return F.count(F.lit(1))


def topline_by_release(history: DataFrame, real: str = REAL) -> DataFrame:
    """All outlays per release and fiscal year, nominal and real."""
    return history.groupBy("base_year", "fy").agg(
        _sum("amount").alias("amount"), _sum(real).alias(real), _rows().alias("rows")
    ).select(
        "base_year", "fy", (F.col("fy") - F.col("base_year")).cast("int").alias("year_offset"), "amount", real, "rows"
    )


def defense_topline_by_release(defense: DataFrame, real: str = REAL) -> DataFrame:
    """Defense outlays per release and fiscal year with the status of the
    year in that release."""
    offset = (F.col("fy") - F.col("base_year")).cast("int")
    return (
        defense.groupBy("base_year", "fy")
        .agg(_sum("amount").alias("amount"), _sum(real).alias(real), _rows().alias("rows"))
        .select(
            "base_year",
            "fy",
            offset.alias("year_offset"),
            C.enacted_category(offset).alias("enacted_category"),
            "amount",
            real,
            "rows",
        )
    )


def fydp_projection_error(defense_topline: DataFrame, real: str = REAL) -> DataFrame:
    """Each release's request and projections against the first actual
    report of the same year, two releases later. The topline has one row
    per release and year, so the self-join is small."""
    t = defense_topline.where(F.col(real).isNotNull()).select("base_year", "fy", F.col(real).alias("total"))
    projected = t.where(F.col("fy") >= F.col("base_year")).alias("p")
    actual = t.alias("a")
    joined = projected.join(
        actual,
        (F.col("a.fy") == F.col("p.fy")) & (F.col("a.base_year") == F.col("p.fy") + 2),
    )
    err = F.col("p.total") - F.col("a.total")
    return joined.select(
        F.col("p.base_year").alias("base_year"),
        F.col("p.fy").alias("fy"),
        F.col("p.total").alias("projected"),
        F.col("a.total").alias("actual"),
        err.alias("error"),
        F.try_divide(err, F.col("a.total")).alias("error_pct"),
    )


def function_share_of_total(current: DataFrame) -> DataFrame:
    """Each budget function's share of the year's total outlays."""
    per = current.groupBy("fy", "function_code").agg(_sum("amount").alias("amount"))
    total = F.sum("amount").over(Window.partitionBy("fy"))
    return per.select("fy", "function_code", "amount", F.try_divide(F.col("amount"), total).alias("share"))


def bea_category_split_by_year(current: DataFrame) -> DataFrame:
    """Discretionary, mandatory and net-interest parts of each year."""
    per = current.groupBy("fy", "bea_category").agg(_sum("amount").alias("amount"))
    total = F.sum("amount").over(Window.partitionBy("fy"))
    return per.select("fy", "bea_category", "amount", F.try_divide(F.col("amount"), total).alias("share"))


def real_growth_by_function(current: DataFrame, real: str = REAL) -> DataFrame:
    """Year-over-year real growth per budget function."""
    per = current.groupBy("function_code", "fy").agg(_sum(real).alias("real"))
    w = Window.partitionBy("function_code").orderBy("fy")
    prev_fy = F.lag("fy").over(w)
    prev_real = F.lag("real").over(w)
    out = per.select(
        "function_code",
        "fy",
        "real",
        F.when(prev_fy == F.col("fy") - 1, prev_real).alias("previous_real"),
    )
    return out.withColumn("growth", F.try_divide(F.col("real"), F.col("previous_real")) - F.lit(1.0))


def top_accounts_by_real_growth(
    current: DataFrame, start: int = 2021, end: int = 2026, n: int = 100, real: str = REAL
) -> DataFrame:
    """The ``n`` account lines with the largest real growth from ``start``
    to ``end``. The ordering is a per-task top-n followed by a merge of
    those candidates (TakeOrderedAndProject), never a global sort."""
    per = current.where(F.col("fy").isin(start, end)).groupBy(*LINE_KEY).agg(
        F.sum(F.when(F.col("fy") == start, F.col(real))).alias("r0"),
        F.sum(F.when(F.col("fy") == end, F.col(real))).alias("r1"),
    )
    eligible = per.where(F.col("r0").isNotNull() & F.col("r1").isNotNull() & (F.col("r0") > 0)).withColumn(
        "growth", F.col("r1") / F.col("r0") - F.lit(1.0)
    )
    order = [F.col("growth").desc()] + [F.col(k).asc_nulls_first() for k in LINE_KEY]
    top = eligible.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *LINE_KEY, "r0", "r1", "growth")


def account_lifecycle(history: DataFrame) -> DataFrame:
    """First and last year and release of each account line."""
    return history.groupBy(*LINE_KEY).agg(
        F.min("fy").alias("first_fy"),
        F.max("fy").alias("last_fy"),
        F.count_distinct("base_year").alias("releases"),
        F.min("base_year").alias("first_release"),
        F.max("base_year").alias("last_release"),
        _sum("amount").alias("amount"),
    )


def new_and_discontinued_accounts(history: DataFrame, first: int = 2009, last: int = 2022) -> DataFrame:
    """Lines each release adds ('new') or drops ('dropped') against the
    release before. One aggregation gathers each line's releases (at most
    one entry per release); the comparison runs on that short array."""
    releases = history.groupBy(*LINE_KEY).agg(F.collect_set("base_year").alias("releases"))
    r = F.col("releases")
    new = F.filter(
        r, lambda y: (y >= first) & (y <= last) & ~F.array_contains(r, y - 1)
    )
    dropped = F.transform(
        F.filter(r, lambda y: (y + 1 >= first) & (y + 1 <= last) & ~F.array_contains(r, y + 1)),
        lambda y: y + 1,
    )
    events = F.concat(
        F.transform(new, lambda y: F.struct(y.alias("base_year"), F.lit("new").alias("status"))),
        F.transform(dropped, lambda y: F.struct(y.alias("base_year"), F.lit("dropped").alias("status"))),
    )
    return releases.select(*LINE_KEY, F.inline(events)).select("base_year", "status", *LINE_KEY)


def budget_authority_vs_outlays(histories: DataFrame) -> DataFrame:
    """Budget authority beside outlays per line, release and year, from a
    history holding both budget types: one grouped aggregate with a sum per
    type, instead of two aggregates and a join."""
    releases = line_releases(amounts_by_type(histories), "budget_authority", "outlays").select(*LINE_KEY, F.inline("releases"))
    per = releases.select(*LINE_KEY, "base_year", F.inline("series"))
    return per.withColumn("spendout", F.try_divide(F.col("outlays"), F.col("budget_authority")))


def on_off_budget_totals(history: DataFrame) -> DataFrame:
    return history.groupBy("base_year", "fy", "on_or_off_budget").agg(
        _sum("amount").alias("amount"), _rows().alias("rows")
    )


def bca_category_totals(history: DataFrame, real: str = REAL) -> DataFrame:
    return history.groupBy("base_year", "fy", "bca_original_category", "bca_revised_category").agg(
        _sum("amount").alias("amount"), _sum(real).alias(real), _rows().alias("rows")
    )


def bca_scope_comparison(history: DataFrame) -> DataFrame:
    """Security labels under the table-wide discretionary test (as
    published) against the per-row test."""
    row_scope = C.security_rule() & C.is_discretionary()
    return history.groupBy("base_year").agg(
        _rows().alias("rows"),
        F.count(F.when(F.col("bca_original_category") == C.BCA_SECURITY, 1)).alias("security_table_scope"),
        F.count(F.when(row_scope, 1)).alias("security_row_scope"),
        F.count(F.when(F.col("bca_revised_category") == C.BCA_DEFENSE, 1)).alias("defense"),
    )


def totals_by_function_year(current: DataFrame, function_lookup: DataFrame, real: str = REAL) -> DataFrame:
    """Outlays by budget function and year with the function's title."""
    titles = function_lookup.groupBy("function_code").agg(F.min("function_title").alias("function_title"))
    per = current.groupBy("function_code", "fy").agg(
        _sum("amount").alias("amount"), _sum(real).alias(real), _rows().alias("rows")
    )
    return per.join(titles, "function_code", "left").select(
        "function_code", "fy", "function_title", "amount", real, "rows"
    )


def agency_totals_by_year(current: DataFrame, real: str = REAL) -> DataFrame:
    return current.groupBy("agency_code", "fy").agg(
        _sum("amount").alias("amount"), _sum(real).alias(real), _rows().alias("rows")
    )


def request_enacted_actual(history: DataFrame) -> DataFrame:
    """Request (release fy), enacted (release fy + 1) and actual (release
    fy + 2) amounts of each line and year, in one grouped aggregate."""
    offset = F.col("base_year") - F.col("fy")
    near = history.where(offset.between(0, 2))
    per = near.groupBy(*LINE_KEY, "fy").agg(
        F.sum(F.when(offset == 0, F.col("amount"))).alias("request"),
        F.sum(F.when(offset == 1, F.col("amount"))).alias("enacted"),
        F.sum(F.when(offset == 2, F.col("amount"))).alias("actual"),
    )
    return per.select(
        *LINE_KEY,
        "fy",
        "request",
        "enacted",
        "actual",
        (F.col("enacted") - F.col("request")).alias("enacted_change"),
        (F.col("actual") - F.col("enacted")).alias("actual_change"),
    )


def account_revisions_between_releases(history: DataFrame) -> DataFrame:
    """Each line's amount for a year against the release before. Both are in
    the line's row, so its amounts are looked up there."""
    before = lambda r: F.flatten(F.filter("releases", lambda x: x["base_year"] == r["base_year"] - 1)["series"])
    compared = F.transform("releases", lambda r: F.struct(r["base_year"].alias("base_year"), r["series"].alias("series"), before(r).alias("before")))
    per = line_releases(history, "amount").select(*LINE_KEY, F.inline(compared)).withColumn("before", F.map_from_entries("before"))
    out = per.select(*LINE_KEY, "base_year", "before", F.inline("series")).withColumn("previous_amount", F.try_element_at("before", "fy"))
    return out.select(*LINE_KEY, "base_year", "fy", "amount", "previous_amount", (F.col("amount") - F.col("previous_amount")).alias("revision"))


def share_of_gdp(current: DataFrame, gdp: DataFrame, value: str) -> DataFrame:
    """Per fiscal year: the sum of amount and its share of nominal GDP (GDP
    is null when the year is absent, null or repeated in the table)."""
    per = current.groupBy("fy").agg(_sum("amount").alias(value))
    g = unique_by(gdp.select("fy", F.col("amount_gdp").alias("gdp")), ["fy"], ["gdp"])
    out = per.join(g, "fy", "left")
    return out.select("fy", value, "gdp", F.try_divide(F.col(value), F.col("gdp")).alias("share"))


def own_release_deflated_history(history: DataFrame, deflators: DataFrame) -> DataFrame:
    """Each release's rows deflated with that release's own price table."""
    own = unique_by(deflators, ["table_base_year", "fy"], ["index", "index_base_year"]).select(
        F.col("table_base_year").alias("base_year"),
        "fy",
        F.col("index").alias("deflator_index_own"),
        F.col("index_base_year").alias("index_base_year_own"),
    )
    joined = history.join(own, ["base_year", "fy"], "left")
    return joined.select(
        "budget_type",
        "base_year",
        "agency_code",
        "bureau_code",
        "account_code",
        "subfunction_code",
        "bea_category",
        "fy",
        "amount",
        "deflator_index_own",
        "index_base_year_own",
        F.try_divide(F.col("amount"), F.col("deflator_index_own")).alias("amount_deflated_own"),
    )


def constant_dollars_any_year(current: DataFrame, target_deflators: DataFrame, year: int = 2015) -> DataFrame:
    """The target release in dollars of fiscal year ``year``: amount times
    index(year) / index(fy), computed as amount * (index(year) / index(fy))
    so that the result equals the amount exactly at fy = year."""
    idx = unique_by(target_deflators, ["fy"], ["index"])
    anchor = idx.where(F.col("fy") == F.lit(year)).select("index").scalar()
    joined = current.join(idx, "fy", "left")
    ratio = F.try_divide(anchor, F.col("index"))
    return joined.select(
        *LINE_KEY,
        "fy",
        "amount",
        (F.col("amount") * ratio).alias("amount_deflated_gdp_y"),
    )


def approx_distinct_account_lines(histories: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct lines per budget type and
    release; each task keeps a fixed-size sketch, so no group is ever
    gathered in one place."""
    line = F.struct(*LINE_KEY)
    return histories.groupBy("budget_type", "base_year").agg(
        F.approx_count_distinct(line, rsd).cast("double").alias("lines_estimate")
    )


def approx_amount_quantiles(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of amounts per function,
    from mergeable quantile sketches (rank error about 1/accuracy)."""
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    per = current.groupBy("function_code").agg(_rows().alias("rows"), q.alias("q"))
    return per.select("function_code", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def sampled_account_audit(current: DataFrame, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """Bernoulli sample: each row is kept independently with probability
    ``fraction``; a task-local filter, no shuffle."""
    return current.sample(withReplacement=False, fraction=fraction, seed=seed)


def defense_share_of_outlays(history: DataFrame) -> DataFrame:
    """Defense outlays as a share of all outlays per release and fiscal
    year: how each release's request and projections shift spending
    toward or away from defense. One grouped aggregate with a conditional
    sum."""
    per = history.groupBy("base_year", "fy").agg(
        _sum("amount").alias("outlays"),
        F.sum(F.when(F.col("national_defense") == C.YES, F.col("amount"))).alias("defense_outlays"),
    )
    return per.select(
        "base_year",
        "fy",
        "outlays",
        F.coalesce("defense_outlays", F.lit(0.0)).alias("defense_outlays"),
        F.try_divide(F.coalesce("defense_outlays", F.lit(0.0)), F.col("outlays")).alias("share"),
    )
