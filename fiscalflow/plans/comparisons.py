"""Comparisons of releases and landings: real amounts across releases, the
choice of deflator, corrections by later landings, lines that continue under
other codes, and how budget authority turns into outlays."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fiscalflow.functions.text import BUDGET_AUTHORITY, OUTLAYS, pad_code, release_budget_type, release_year
from fiscalflow.operators import classify as C
from fiscalflow.operators.cells import wide_from_rows, year_amounts
from fiscalflow.operators.landings import CHUNK_KEY
from fiscalflow.operators.prices import category_indices, index_column, real_gdp, rebased_index_by_release, unique_by
from fiscalflow.plans.history import LINE_COLUMNS, Refresh
from fiscalflow.plans.series import LINE_KEY, amounts_by_type, line_releases, sum_by_year
from fiscalflow.session import ensure_checkpoint_dir
from fiscalflow.sources.tables import BudgetTables

LAGS = range(6)


def _nonzero(column: str) -> F.Column:
    return F.nullif(F.col(column), F.lit(0.0))


def account_history_by_release_year(history: DataFrame, deflators: DataFrame, refresh: Refresh = Refresh()) -> DataFrame:
    """Amounts in dollars of their release's own year, by that release's price
    table, and from there in target-year dollars, by the target release's
    table. A missing, repeated or zero index leaves the amounts null. The
    indices, one row per release and year, are broadcast."""
    own = unique_by(rebased_index_by_release(deflators), ["table_base_year", "fy"], ["index_rebased"]).select(
        F.col("table_base_year").alias("base_year"), "fy", _nonzero("index_rebased").alias("deflator_index_release")
    )
    target = index_column(refresh.target_year)
    link = unique_by(real_gdp(deflators, refresh.target_year, refresh.index_base_year), ["fy"], [target]).select(
        F.col("fy").alias("base_year"), _nonzero(target).alias("deflator_index_link")
    )
    deflated = F.col("amount") / F.col("deflator_index_release")
    return history.join(F.broadcast(own), ["base_year", "fy"], "left").join(F.broadcast(link), "base_year", "left").select(
        *LINE_COLUMNS,
        "deflator_index_release",
        deflated.alias("amount_deflated_release"),
        "deflator_index_link",
        (deflated / F.col("deflator_index_link")).alias(f"amount_deflated_{refresh.target_year}"),
    )


def category_deflated_accounts(history: DataFrame, tables: BudgetTables, year: int = 2022) -> DataFrame:
    """The history with two more columns: the price index of security outlays
    for defense rows, of other outlays for the rest, relative to ``year``, and
    the amount it gives. Both are null without a single usable index."""
    indices = unique_by(category_indices(tables.price_sheets, tables.index_base_map, year), ["fy"], ["security", "other"])
    indices = indices.select("fy", _nonzero("security").alias("security"), _nonzero("other").alias("other"))
    anchor = indices.where(F.col("fy") == year).select(F.struct("security", "other")).scalar()
    index = F.when(F.col("national_defense") == C.YES, F.col("security") / anchor["security"]).otherwise(F.col("other") / anchor["other"])
    name = f"deflator_index_category_{year}"
    return history.join(F.broadcast(indices), "fy", "left").select(
        *history.columns, index.alias(name), (F.col("amount") / index).alias(f"amount_deflated_category_{year}")
    )


def relanding_corrections(tables: BudgetTables) -> DataFrame:
    """Amounts per account line and year that a re-landed file chunk changed
    by half a dollar or more against the landing it replaced.

    Rows keep their amounts in an array and meet by line, once with those of the
    landing before and once with those of the landing after, so that tasks hold a
    line's years only while they compare them. Rows of chunks that landed once are
    left out before anything is shuffled."""
    order = Window.partitionBy(*CHUNK_KEY).orderBy("landed_at", "batch_id")
    landings = tables.load_batches.select(
        "batch_id", *CHUNK_KEY, F.lag("batch_id").over(order).alias("previous_batch_id"), F.lead("batch_id").over(order).alias("next_batch_id")
    )
    relanded = landings.where("previous_batch_id IS NOT NULL OR next_batch_id IS NOT NULL")
    rows = tables.account_sheets.join(F.broadcast(relanded), "batch_id")
    rows = rows.withColumns({"base_year": release_year("source_file"), "budget_type": release_budget_type("source_file")})
    wide = wide_from_rows(rows, tables.sheet_headers, ("batch_id", "sheet_row", "previous_batch_id", "next_batch_id"))
    packed = wide.withColumns({"subfunction_code": pad_code("subfunction_code"), "amounts": year_amounts()}).select(
        "batch_id", "sheet_row", "previous_batch_id", "next_batch_id", *LINE_KEY, "amounts"
    )
    # Copies of a row rarely lie in one task, so they are looked for after the shuffle only.
    once = packed.repartition("batch_id", "sheet_row").dropDuplicates(["batch_id", "sheet_row"]).where(F.size("amounts") > 0)
    itself = F.struct(F.when(F.col("previous_batch_id").isNotNull(), F.col("batch_id")).alias("later"), F.lit(False).alias("replaced"))
    replaced = F.struct(F.col("next_batch_id").alias("later"), F.lit(True).alias("replaced"))
    sides = once.select(*LINE_KEY, "amounts", F.inline(F.array(itself, replaced))).where("later IS NOT NULL")
    of_side = lambda side: sum_by_year(F.flatten(F.collect_list(F.when(side, F.col("amounts")))), ("amount",))
    lines = sides.repartition("later", *LINE_KEY).groupBy("later", *LINE_KEY).agg(
        F.map_from_entries(of_side(F.col("replaced"))).alias("before"), F.map_from_entries(of_side(~F.col("replaced"))).alias("after")
    )
    amount = lambda side, year: F.coalesce(F.try_element_at(side, year), F.lit(0.0))
    years = F.transform(
        F.array_union(F.map_keys("before"), F.map_keys("after")),
        lambda year: F.struct(year.alias("fy"), amount("before", year).alias("previous_amount"), amount("after", year).alias("amount")),
    )
    compared = (
        lines.select("later", *LINE_KEY, F.inline(years))
        .withColumn("correction", F.col("amount") - F.col("previous_amount"))
        .where(F.abs("correction") >= 0.5)
    )
    return compared.join(F.broadcast(relanded), F.col("later") == F.col("batch_id")).select(
        "batch_id", "previous_batch_id", *CHUNK_KEY, *LINE_KEY, "fy", "previous_amount", "amount", "correction"
    )


def recoded_account_lines(history: DataFrame, first: int = 2009, last: int = 2022, least: int = 5) -> DataFrame:
    """Pairs of a line that a release drops and one that it adds, whose past
    amounts are equal in at least ``least`` years and in half of all years."""
    return recoded_lines(line_releases(history, "amount"), first, last, least)


def recoded_lines(lines: DataFrame, first: int = 2009, last: int = 2022, least: int = 5) -> DataFrame:
    """``recoded_account_lines`` from the rows of ``line_releases``.

    Two series can only have amounts in common that a dropped and an added line
    report. With m of those and k needed, they must share one of the m - k + 1
    rarest. Only lines that do are compared, so common amounts such as one
    thousand dollars pair nothing."""
    ensure_checkpoint_dir(lines.sparkSession)
    year = F.col("base_year")
    sides = F.array(
        F.struct((year + 1).alias("release"), F.lit(True).alias("dropped"), F.array_contains("listed", year + 1).alias("stays")),
        F.struct(year.alias("release"), F.lit(False).alias("dropped"), F.array_contains("listed", year - 1).alias("stays")),
    )
    listed = lines.select(F.struct(*LINE_KEY).alias("line"), F.col("releases.base_year").alias("listed"), F.inline("releases"))
    changes = listed.select("line", "series", F.inline(sides)).where(~F.col("stays") & F.col("release").between(first, last))
    past = F.filter("series", lambda x: (x["fy"] <= F.col("release") - 3) & (x["amount"] != 0))
    past = F.transform(past, lambda x: F.struct(x["fy"].alias("fy"), x["amount"].alias("amount")))
    changes = changes.select("release", "dropped", "line", past.alias("series")).where(F.size("series") >= least)
    # Stored, so that the numbers stay the same for all that follows.
    changes = changes.withColumn("id", F.monotonically_increasing_id()).checkpoint()

    amounts = changes.select("release", "dropped", "id", F.inline("series"))
    usage = amounts.groupBy("release", "fy", "amount").agg(F.count("*").alias("uses"), F.count_if("dropped").alias("drops"))
    shared = amounts.join(usage.where("drops > 0 AND drops < uses"), ["release", "fy", "amount"]).groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("uses", "fy", "amount"))).alias("shared")
    )
    needed = F.greatest(F.lit(least), F.ceil(F.size("series") / 2).cast("int"))
    matched = changes.join(shared, "id").withColumn("needed", needed).where(F.size("shared") >= F.col("needed"))
    keyed = matched.select("release", "dropped", "id", F.explode(F.slice("shared", F.lit(1), F.size("shared") - F.col("needed") + 1)).alias("key"))
    side = lambda dropped, name: keyed.where(F.col("dropped") == dropped).select("release", "key", F.col("id").alias(name))
    pairs = side(True, "old_id").join(side(False, "new_id"), ["release", "key"]).select("release", "old_id", "new_id").distinct()

    of = lambda name: matched.select(F.col("id").alias(f"{name}_id"), F.col("line").alias(name), F.col("series").alias(f"{name}_series"))
    years_equal = F.size(F.array_intersect("old_series", "new_series")).cast("long")
    years_either = F.size(F.array_union("old_series.fy", "new_series.fy")).cast("long")
    compared = pairs.join(of("old"), "old_id").join(of("new"), "new_id").select(
        F.col("release").alias("base_year"), "old", "new", years_equal.alias("years_equal"), years_either.alias("years_either")
    )
    return compared.where((F.col("years_equal") >= least) & (2 * F.col("years_equal") >= F.col("years_either"))).select(
        "base_year", *[F.col(f"old.{c}").alias(f"old_{c}") for c in LINE_KEY], *[F.col(f"new.{c}").alias(f"new_{c}") for c in LINE_KEY],
        "years_equal", "years_either",
    )


def nonnegative_rates(products: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """The non-negative x with the least x'Px - 2t'x. Some best x solves the
    plain equations of the lags that it uses, so all sets of lags are tried."""
    best, least = np.zeros(len(targets)), 0.0
    for size in range(1, len(targets) + 1):
        for used in map(list, combinations(range(len(targets)), size)):
            x = np.linalg.lstsq(products[np.ix_(used, used)], targets[used], rcond=None)[0]
            loss = x @ products[np.ix_(used, used)] @ x - 2 * targets[used] @ x
            if x.min() >= 0 and loss < least:
                best, least = np.zeros(len(targets)), loss
                best[used] = x
    return best


def outlay_rates(histories: DataFrame, release: int = 2022, first: int = 1981, last: int = 2020) -> DataFrame:
    """Share of a year's budget authority that is spent in that year and each
    of the five after it, per budget function, by non-negative least squares
    over account lines and years.

    Spark reduces the observations to sums of products, a row per function;
    only those reach the solver."""
    listed = amounts_by_type(histories.where(F.col("base_year") == release))
    series = line_releases(listed, "budget_authority", "outlays", by=("function_code",)).select("function_code", F.inline("releases"))
    dated = F.transform("series", lambda x: F.struct(x["fy"], F.struct(x["outlays"].alias("spent"), x["budget_authority"].alias("granted"))))
    years = series.select("function_code", F.map_from_entries(dated).alias("years"))
    at = lambda fy, what: F.coalesce(F.try_element_at("years", fy)[what], F.lit(0.0))
    dated = years.select("function_code", "years", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("fy"))
    seen = dated.select("function_code", at(F.col("fy"), "spent").alias("y"), *[at(F.col("fy") - k, "granted").alias(f"x{k}") for k in LAGS])
    seen = seen.where(" OR ".join(f"{c} <> 0" for c in seen.columns[1:]))
    products = seen.groupBy("function_code").agg(
        F.count("*").alias("observations"),
        F.array(*[F.sum(F.col(f"x{i}") * F.col(f"x{j}")) for i in LAGS for j in LAGS]).alias("products"),
        F.array(*[F.sum(F.col(f"x{i}") * F.col("y")) for i in LAGS]).alias("targets"),
    )

    @F.pandas_udf("array<double>")
    def solve(products: pd.Series, targets: pd.Series) -> pd.Series:
        return pd.Series([nonnegative_rates(np.reshape(p, (len(t), len(t))), np.array(t)) for p, t in zip(products, targets)])

    rates = products.select("function_code", "observations", solve("products", "targets").alias("rates"))
    return rates.select("function_code", F.posexplode("rates").alias("lag", "rate"), "observations").select("function_code", "lag", "rate", "observations")
