"""Price tables: GDP and price index per release and fiscal year, rebasing
and deflation.

Price tables are small and fixed (one sheet per release, about a hundred
rows each), so joins against them are size-checked broadcasts and the anchor
of a rebased index is a scalar subquery evaluated once per query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fiscalflow.functions.text import parse_year_label, price_table_release, to_number

GDP_UNIT = 1e9


def labelled_price_rows(price_sheets: DataFrame, index_base_map: DataFrame, **more: int) -> DataFrame:
    """Every price-sheet row with its cells A to C as text, its release
    (``table_base_year``), parsed fiscal year and the release's index base
    year (null on a miss). ``more`` names further cells by their position."""
    rows = price_sheets.select(
        "source_file",
        "sheet_row",
        price_table_release("source_file").alias("table_base_year"),
        F.try_element_at("cells", F.lit(1)).alias("a"),
        F.try_element_at("cells", F.lit(2)).alias("b"),
        F.try_element_at("cells", F.lit(3)).alias("c"),
        *[F.try_element_at("cells", F.lit(position)).alias(name) for name, position in more.items()],
    ).withColumn("fy", parse_year_label("a"))
    base_years = index_base_map.select("table_base_year", "index_base_year")
    return rows.join(base_years, "table_base_year", "left")


def _kept(rows: DataFrame) -> F.Column:
    return (
        F.col("a").isNotNull()
        & F.col("c").isNotNull()
        & (F.col("a") != "TQ")
        & F.col("table_base_year").isNotNull()
        & F.col("fy").isNotNull()
        & F.col("b").isNotNull()
        & F.col("index_base_year").isNotNull()
    )


def deflator_history(price_sheets: DataFrame, index_base_map: DataFrame) -> DataFrame:
    """(table_base_year, fy, amount_gdp, index, index_base_year): every
    release's price table stacked, one row per data row. Title, header,
    transition-quarter and footnote rows drop out; GDP or index text that is
    not a plain number becomes null and the row stays."""
    rows = labelled_price_rows(price_sheets, index_base_map)
    return rows.where(_kept(rows)).select(
        "table_base_year",
        "fy",
        (to_number("b") * F.lit(GDP_UNIT)).alias("amount_gdp"),
        to_number("c").alias("index"),
        "index_base_year",
    )


def category_indices(price_sheets: DataFrame, index_base_map: DataFrame, release: int) -> DataFrame:
    """(fy, security, other): one release's price indices of security outlays
    and of all other outlays."""
    rows = labelled_price_rows(price_sheets, index_base_map, security=5, other=6)
    kept = release_deflators(rows.where(_kept(rows)), release)
    return kept.select("fy", to_number("security").alias("security"), to_number("other").alias("other"))


def price_sheet_rejects(price_sheets: DataFrame, index_base_map: DataFrame) -> DataFrame:
    """Price-sheet rows the deflator history drops, with the first reason
    that applies."""
    rows = labelled_price_rows(price_sheets, index_base_map)
    reason = (
        F.when(F.col("a").isNull(), "no_label")
        .when(F.col("c").isNull(), "no_index")
        .when(F.col("a") == "TQ", "tq")
        .when(F.col("fy").isNull(), "bad_year")
        .when(F.col("index_base_year").isNull(), "no_base_year")
        .when(F.col("b").isNull(), "no_gdp")
    )
    return rows.select("source_file", "sheet_row", reason.alias("reason")).where(F.col("reason").isNotNull())


def release_deflators(deflators: DataFrame, release: int) -> DataFrame:
    """Rows of one price-table release."""
    return deflators.where(F.col("table_base_year") == F.lit(release))


def anchor_index(deflators: DataFrame, fy: int) -> F.Column:
    """Scalar subquery: the index of the row for fiscal year ``fy``. The
    query fails when there is no such row or more than one."""
    at_year = deflators.where(F.col("fy") == F.lit(fy))
    stats = at_year.agg(F.struct(F.count(F.lit(1)).alias("n"), F.max("index").alias("index")).alias("s")).scalar()
    return F.when(stats["n"] == 1, stats["index"]).otherwise(
        F.raise_error(F.lit(f"price table must hold exactly one row for fiscal year {fy}")).cast("double")
    )


def index_column(year: int) -> str:
    return f"deflator_index_gdp_{year}"


def deflated_column(year: int) -> str:
    return f"amount_deflated_gdp_{year}"


def real_gdp(deflators: DataFrame, target_year: int = 2022, index_base_year: int = 2012) -> DataFrame:
    """Nominal GDP of the target release with its index, the index rebased
    to the target year and GDP in both years' dollars. Fails (when
    evaluated) if the target year is missing or repeated."""
    current = release_deflators(deflators, target_year)
    anchor = anchor_index(current, target_year)
    base_idx = F.col("index")
    target_idx = F.try_divide(F.col("index"), anchor)
    cols = [
        F.col("fy"),
        F.col("amount_gdp"),
        base_idx.alias(index_column(index_base_year)),
    ]
    if target_year != index_base_year:
        cols.append(target_idx.alias(index_column(target_year)))
    out = current.select(*cols)
    out = out.withColumn(deflated_column(index_base_year), F.try_divide("amount_gdp", index_column(index_base_year)))
    if target_year != index_base_year:
        out = out.withColumn(deflated_column(target_year), F.try_divide("amount_gdp", index_column(target_year)))
    return out


def check_anchor(deflators: DataFrame, target_year: int) -> None:
    """Eager check that the target release has exactly one row for the
    target year; raises ValueError otherwise. Runs on the small price table
    before anything is written."""
    n = release_deflators(deflators, target_year).where(F.col("fy") == F.lit(target_year)).count()
    if n != 1:
        raise ValueError(f"price table of release {target_year} holds {n} rows for fiscal year {target_year}, expected 1")


def current_deflators(deflators: DataFrame, target_year: int = 2022) -> DataFrame:
    """The target release's index per fiscal year, without GDP."""
    return release_deflators(deflators, target_year).select("table_base_year", "fy", "index", "index_base_year")


def historical_deflators(deflators: DataFrame) -> DataFrame:
    """Every release's index per fiscal year, without GDP."""
    return deflators.select("table_base_year", "fy", "index", "index_base_year")


def unique_by(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """One row per key with its values, null when the key is repeated."""
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), *[F.max(v).alias(v) for v in values])
    return agg.select(*keys, *[F.when(F.col("_n") == 1, F.col(v)).alias(v) for v in values])


def rebased_index_by_release(deflators: DataFrame) -> DataFrame:
    """Every release's index rebased to 1 in that release's own year. The
    anchor is null when the release's own year is missing, repeated, null
    or zero."""
    anchors = unique_by(
        deflators.where(F.col("fy") == F.col("table_base_year")), ["table_base_year"], ["index"]
    ).withColumnRenamed("index", "anchor")
    return deflators.join(anchors, "table_base_year", "left").select(
        "table_base_year",
        "fy",
        "index",
        "index_base_year",
        F.try_divide("index", "anchor").alias("index_rebased"),
    )


def gdp_revisions_across_releases(deflators: DataFrame) -> DataFrame:
    """Nominal GDP of each fiscal year per release beside the value of the
    closest earlier release that has one, and the revision. Partitions of
    the window hold one fiscal year's releases."""
    per_release = (
        deflators.where(F.col("amount_gdp").isNotNull())
        .groupBy("fy", "table_base_year")
        .agg(F.avg("amount_gdp").alias("amount_gdp"))
    )
    w = Window.partitionBy("fy").orderBy("table_base_year")
    prev = per_release.select(
        "fy",
        "table_base_year",
        "amount_gdp",
        F.lag("table_base_year").over(w).alias("previous_release"),
        F.lag("amount_gdp").over(w).alias("previous_amount_gdp"),
    )
    revision = F.col("amount_gdp") - F.col("previous_amount_gdp")
    return prev.select(
        "fy",
        "table_base_year",
        "amount_gdp",
        "previous_release",
        "previous_amount_gdp",
        revision.alias("revision"),
        F.try_divide(revision, F.col("previous_amount_gdp")).alias("revision_pct"),
    )
