"""Prepares the documents table for language-model training.

Toxic documents go, repeated lines and near-duplicate documents are removed,
passages that several documents share are cut out, and what is left is packed
into sequences. Each stage reads what the one before it has written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalflow.llm.frames import stored
from fiscalflow.llm.jobs import read, tokenizer_file
from fiscalflow.llm.line_dedup import without_repeated_lines
from fiscalflow.llm.packing import pack_documents
from fiscalflow.llm.repeated_text import without_repeated_text
from fiscalflow.llm.simhash import without_near_duplicates
from fiscalflow.llm.toxic_passages import fit_toxicity, without_toxic_documents


def counted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, if it has that column, as its texts are now."""
    return docs.select(*[F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else c for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the labelled ones show to be toxic."""
    return without_toxic_documents(docs, fit_toxicity(docs, read(spark, sf_dir, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of all lines that are equal or alike."""
    return counted(without_repeated_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_duplicates(docs)


def cut_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages of 200 bytes or more that occur elsewhere."""
    return counted(without_repeated_text(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents' tokens out in sequences of 4096."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_shared_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
