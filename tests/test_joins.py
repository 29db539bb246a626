from collections import Counter

from pyspark.sql import functions as F

from fiscalflow.operators.joins import spread_join


def test_crowded_keys_are_dealt_to_several_tasks(spark):
    # Half of all rows have the key 7, and all of these are equal.
    rows = spark.range(20_000).select(F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id")).alias("key"), F.lit("x").alias("value"))
    rows = rows.unionByName(spark.createDataFrame([(None, "null"), (-1, "no group")], "key long, value string"))
    groups = rows.where("key >= 0").groupBy("key").agg(F.count("*").alias("n"), F.max("value").alias("most"))
    joined = spread_join(rows, groups, "key", "n")
    assert joined.columns == ["key", "value", "most"]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = joined.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert Counter(r["key"] for r in got) == Counter({7: 10_001} | {i: 1 for i in range(1, 20_000, 2) if i != 7})
    tasks = Counter(r["task"] for r in got)
    assert max(tasks.values()) < 3 * 20_000 / len(tasks)


def test_no_rows(spark):
    rows = spark.createDataFrame([], "key long")
    assert spread_join(rows, rows.withColumn("n", F.lit(1)), "key", "n").count() == 0
