"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fiscalflow.session import work_folder

AnyText = TypeVar("AnyText", str, bytes)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet in the cluster's shared folder and read
    again: later steps neither repeat its work nor depend on the executors
    that did it."""
    spark = df.sparkSession
    path = work_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow string column as UTF-8 bytes, null as empty."""
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]


def grouped(texts: Iterable[AnyText], size: int = 50_000) -> Iterator[list[AnyText]]:
    """``texts`` in lists that hold about ``size`` characters or one long text."""
    group, held = [], 0
    for text in texts:
        group.append(text)
        held += len(text)
        if held >= size:
            yield group
            group, held = [], 0
    if group:
        yield group


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def map_rows(df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], dict | Iterator[dict]]], schema: str | StructType) -> DataFrame:
    """Map Arrow batches of ``df`` to columns. ``make`` runs once per task and
    returns the function applied to every batch, so that what it loads is
    shared by the task's batches. Where a batch gives far more than it holds, that
    function may return an iterator and hand its columns on part by part."""
    arrow = to_arrow_schema(StructType.fromDDL(schema) if isinstance(schema, str) else schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for batch in batches:
            result = apply(batch)
            for columns in [result] if isinstance(result, dict) else result:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[f.name], type=f.type) if not isinstance(columns[f.name], pa.Array) else columns[f.name].cast(f.type) for f in arrow],
                    schema=arrow,
                )

    return df.mapInArrow(run, schema)
