"""Joins that stay balanced when a few keys hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_join(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """The inner join of ``rows`` with ``groups`` on ``key``. ``groups`` has one
    row per key, which says in ``size`` how many of ``rows`` have it; that column
    is left out of the result.

    The rows of a crowded key are dealt to several tasks, and the key's group is
    copied to each. Keys are crowded if they hold more than half of what a task
    gets on average, so there are at most twice as many as shuffle partitions,
    which bounds what is broadcast. ``groups`` is read three times; it should be a
    stored table."""
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    limit = (groups.agg(F.sum(size)).first()[0] or 0) // (2 * partitions) + 1
    crowded = groups.where(F.col(size) > limit).select(key, F.ceil(F.col(size) / limit).alias("spread_parts"))
    crowded = F.broadcast(crowded)
    parts = F.coalesce("spread_parts", F.lit(1))
    # Rows are numbered, not hashed, as the rows of a crowded key may all be equal.
    dealt = rows.withColumn("spread_row", F.monotonically_increasing_id()).join(crowded, key, "left")
    dealt = dealt.withColumn("spread_part", F.pmod("spread_row", parts)).drop("spread_row", "spread_parts")
    copies = groups.drop(size).join(crowded, key, "left").withColumn("spread_part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).drop("spread_parts")
    return dealt.join(copies, [key, "spread_part"]).drop("spread_part")
