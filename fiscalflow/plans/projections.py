"""Projections across releases: one series per account although its codes
change, why projections move from release to release, and how far they miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fiscalflow.operators.prices import deflated_column, unique_by
from fiscalflow.plans.comparisons import recoded_lines
from fiscalflow.plans.crosswalk import connected_labels
from fiscalflow.plans.history import Refresh
from fiscalflow.plans.series import LINE_KEY, line_releases
from fiscalflow.session import ensure_checkpoint_dir


def _line(prefix: str = "") -> F.Column:
    return F.struct(*[F.col(prefix + c).alias(c) for c in LINE_KEY])


def account_panel(history: DataFrame, refresh: Refresh = Refresh()) -> DataFrame:
    """One outlays series per account, across code changes.

    Lines that continue under other codes are one account, directly or through
    further lines. Every release repeats the past, so the series comes from one
    release only, the newest that lists any of the account's lines; its smallest
    line there names the account."""
    real = deflated_column(refresh.target_year)
    releases = line_releases(history, "amount", real)
    ensure_checkpoint_dir(history.sparkSession)
    releases = releases.checkpoint()
    pairs = recoded_lines(releases).select(_line("old_").alias("old"), _line("new_").alias("new"))
    linked = pairs.select(F.struct("old", "new").alias("group"), F.explode(F.array("old", "new")).alias("node")).checkpoint()
    labels = connected_labels(linked, linked.select("node").distinct())
    # Of a line's own releases, only its newest can be its account's newest.
    lines = releases.select(_line().alias("line"), F.array_min("releases.base_year").alias("oldest"), F.array_max("releases").alias("newest"))
    lines = lines.join(labels, F.col("line") == F.col("node"), "left").select(
        F.coalesce("label", "line").alias("account"), "line", "oldest", "newest.*"
    )
    accounts = lines.groupBy("account").agg(
        F.min(F.struct((-F.col("base_year")).alias("age"), "line")).alias("newest"),
        F.min("oldest").alias("first_release"),
        F.count("*").alias("lines"),
    ).select("account", (-F.col("newest.age")).alias("base_year"), F.col("newest.line").alias("name"), "first_release", "lines")
    series = lines.select("account", "base_year", F.inline("series")).groupBy("account", "base_year", "fy").agg(F.sum("amount").alias("amount"), F.sum(real).alias(real))
    return series.join(accounts, ["account", "base_year"]).select("name.*", "fy", "base_year", "amount", real, "first_release", "lines")


def projection_change_drivers(history: DataFrame, deflators: DataFrame, first: int = 2009, last: int = 2022) -> DataFrame:
    """Why the outlays that a release and the one before both estimate differ,
    per budget function and year: lines added, lines dropped, the new price
    forecast on what continues, and the rest.

    A line continues if both releases list it or if it lives on under other
    codes. Prices are each release's own, relative to the last year that was
    actual in both. Without one usable index for each, the price and real
    changes are null."""
    ensure_checkpoint_dir(history.sparkSession)
    releases = line_releases(history, "amount", by=("function_code",)).checkpoint()
    sums = releases.select(*LINE_KEY, "function_code", F.inline("releases"))
    pairs = recoded_lines(line_releases(sums.withColumnRenamed("series", "amounts"), "amount"), first, last)
    recoded = pairs.select("base_year", F.explode(F.array(_line("old_"), _line("new_"))).alias("recoded_line"))
    recoded = recoded.groupBy("recoded_line").agg(F.collect_set("base_year").alias("recoded"))
    listed = sums.groupBy(_line().alias("listed_line")).agg(F.collect_set("base_year").alias("releases"))
    listed = listed.join(recoded, F.col("listed_line") == F.col("recoded_line"), "left").drop("recoded_line")

    # Each release's sums count as the new estimate and, a release later, as the previous one.
    year = F.col("base_year")
    roles = F.array(
        F.struct(year.alias("release"), F.lit(0.0).alias("before"), F.col("amount").alias("after"), (year - 1).alias("other")),
        F.struct((year + 1).alias("release"), F.col("amount").alias("before"), F.lit(0.0).alias("after"), (year + 1).alias("other")),
    )
    near = F.filter("series", lambda x: x["fy"] >= year - 1)
    estimates = sums.select(_line().alias("line"), "function_code", "base_year", near.alias("series")).where(F.size("series") > 0)
    estimates = estimates.join(listed, F.col("line") == F.col("listed_line")).select("function_code", "releases", "recoded", "base_year", F.inline("series"))
    estimates = estimates.select("function_code", "releases", "recoded", "fy", F.inline(roles)).where(
        F.col("release").between(first, last) & F.col("fy").between(F.col("release") - 1, F.col("release") + 3)
    )
    continues = F.array_contains("releases", F.col("other")) | F.coalesce(F.array_contains("recoded", F.col("release")), F.lit(False))
    part = lambda condition, amount: F.sum(F.when(condition, F.col(amount)).otherwise(0.0))
    changes = estimates.groupBy("release", "function_code", "fy").agg(
        F.sum("before").alias("previous_amount"),
        F.sum("after").alias("amount"),
        part(~continues, "after").alias("added"),
        (F.lit(0.0) - part(~continues, "before")).alias("dropped"),
        part(continues, "before").alias("continuing"),
    )

    # A few dozen fiscal years of a few dozen releases, looked up in one map.
    indices = unique_by(deflators, ["table_base_year", "fy"], ["index"]).where("index <> 0")
    indices = indices.agg(F.map_from_entries(F.collect_list(F.struct(F.struct("table_base_year", "fy"), "index")))).scalar()
    index = lambda release, fy: F.try_element_at("indices", F.struct(release.alias("table_base_year"), fy.alias("fy")))
    release, fy = F.col("release"), F.col("fy")
    growth = lambda of: index(of, fy) / index(of, release - 3)
    priced = changes.withColumn("indices", indices).withColumn("price_change", F.col("continuing") * (growth(release) / growth(release - 1) - 1))
    rest = F.col("amount") - F.col("previous_amount") - F.col("added") - F.col("dropped") - F.col("price_change")
    return priced.select(
        release.alias("base_year"), "function_code", "fy", "previous_amount", "amount", "added", "dropped", "price_change", rest.alias("real_change")
    )


def projection_ranges(history: DataFrame, target: int = 2022) -> DataFrame:
    """A range around the target release's projections per budget function: each
    is multiplied by how far earlier releases, looking equally far ahead, missed
    the first actual amount, which comes two releases after the year."""
    sums = history.groupBy("function_code", "base_year", "fy").agg(F.sum("amount").alias("amount"))
    actual = F.max(F.when(F.col("base_year") == F.col("fy") + 2, F.col("amount"))).over(Window.partitionBy("function_code", "fy"))
    ahead = sums.withColumn("ratio", actual / F.nullif("amount", F.lit(0.0))).where("fy >= base_year")
    ranges = ahead.groupBy("function_code", (F.col("fy") - F.col("base_year") + target).alias("fy")).agg(
        F.max(F.when(F.col("base_year") == target, F.col("amount"))).alias("projected"),
        F.collect_list(F.when(F.col("base_year") < target, F.col("ratio"))).alias("ratios"),
    ).where("projected IS NOT NULL")
    ranges = ranges.withColumn("products", F.array_sort(F.transform("ratios", lambda r: r * F.col("projected"))))
    n = F.size("products")
    middle = (F.get("products", F.floor((n - 1) / 2).cast("int")) + F.get("products", F.floor(n / 2).cast("int"))) / 2
    return ranges.select(
        "function_code", "fy", "projected", n.cast("long").alias("misses"),
        F.array_min("products").alias("low"), middle.alias("middle"), F.array_max("products").alias("high"),
    )
