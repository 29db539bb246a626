"""Published datasets: the text of snapshots, repeated publishing, and header
names that collide."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fiscalflow import jobs
from fiscalflow.operators.headers import clean_header_names, file_layouts
from fiscalflow.operators.prices import check_anchor
from fiscalflow.session import work_folder
from fiscalflow.sources.snapshot import write_counted, write_snapshot

NOON = dt.datetime(2022, 3, 1, 12, 0)


def local(path: str) -> str:
    return path.removeprefix("file:")


def test_snapshot_keeps_text_as_it_is(spark):
    texts = ["  both  ", "end ", "007", 'a "b", c', "é—"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, t string")
    path = write_snapshot(df, work_folder(spark, "test-snapshot"), "texts", NOON)
    back = spark.read.option("header", True).option("escape", '"').csv(path)
    assert {int(r["n"]): r["t"] for r in back.collect()} == dict(enumerate(texts))


def visible(folder: str) -> list[str]:
    return [f for f in os.listdir(local(folder)) if not f.startswith((".", "_"))]


def test_repeated_snapshot_holds_the_new_rows(spark):
    folder = work_folder(spark, "test-again")
    first = write_snapshot(spark.range(3), folder, "numbers", NOON)
    assert write_counted(spark.range(5), folder, "numbers", NOON) == (first, 5)
    assert spark.read.option("header", True).csv(first).count() == 5
    assert visible(folder) == [os.path.basename(first)]


def test_stopped_snapshot_leaves_nothing(spark):
    folder = work_folder(spark, "test-stopped")
    first = write_snapshot(spark.range(3), folder, "numbers", NOON)
    with pytest.raises(Exception, match="stopped"):
        write_snapshot(spark.range(5).select(F.raise_error(F.lit("stopped")).cast("int").alias("id")), folder, "numbers", NOON)
    assert os.listdir(local(folder)) == [os.path.basename(first)]
    assert spark.read.option("header", True).csv(first).count() == 3
    write_snapshot(spark.range(7), folder, "numbers", NOON)
    assert spark.read.option("header", True).csv(first).count() == 7
    assert not [f for f in os.listdir(local(folder)) if f.endswith(".inprogress")]


def test_names_taken_by_other_headers(spark):
    headers = ["Code", "Code", "Code 2", "Code", "1999"]
    df = spark.createDataFrame([("f", i + 1, h) for i, h in enumerate(headers)], "source_file string, col_no int, header string")
    names = [r["clean_name"] for r in clean_header_names(df).orderBy("col_no").collect()]
    assert names[:4] == ["code", "code_2", "code_2_2", "code_3"]
    assert len(set(names)) == 5
    assert file_layouts(df).first()["columns"] == 5


def test_missing_price_table_fails_before_writing(spark):
    deflators = spark.createDataFrame([(2021, 2021, 1.0)], "table_base_year int, fy int, index double")
    with pytest.raises(ValueError):
        check_anchor(deflators, 2022)


def test_full_history_counts_every_release(spark, small):
    got = jobs.publish_full_history(spark, small)
    rows = {(r["dataset"], r["base_year"]): r["rows"] for r in got.collect()}
    history = jobs.account_history(spark, small).groupBy("base_year").agg(F.count("*").alias("n")).collect()
    assert {k[1]: n for k, n in rows.items() if k[0] == "outlays"} == {r["base_year"]: r["n"] for r in history}
    assert {k[0] for k in rows} == {"outlays", "budget.authority", "historical.deflators"}


def test_full_history_is_written_once_and_compressed(spark, small):
    """The histories are far larger than their sheets, so nothing else keeps a copy."""
    kept = set(os.listdir(local(spark.conf.get("spark.checkpoint.dir"))))
    got = jobs.publish_full_history(spark, small).where("dataset = 'outlays'").collect()
    assert set(os.listdir(local(spark.conf.get("spark.checkpoint.dir")))) <= kept | {"fiscalflow"}
    path = got[0]["path"]
    assert all(f.endswith(".csv.gz") for f in visible(path) if f.startswith("part-"))
    history = jobs.account_history(spark, small)
    back = spark.read.schema(history.schema).option("header", True).option("escape", '"').option("nullValue", "NA").csv(path)
    columns = ["base_year", "fy", "agency_code", "account_name", "amount"]
    assert back.select(columns).exceptAll(history.select(columns)).count() == 0
    assert back.count() == sum(r["rows"] for r in got)
