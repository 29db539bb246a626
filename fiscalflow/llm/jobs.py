"""The corpus operators applied to whole landed tables. Every job takes a
session and the folder of the tables; paths of tokenizer files come from the
folder in ``TOKENIZER_DIR`` unless another is given."""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalflow.llm import byte_bpe, line_dedup, manifest, packing, phrases, quality_rules, repeated_text, shingle_join, simhash
from fiscalflow.llm import site_templates, threshold_search, token_counts, toxic_passages


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 2048."""
    return token_counts.count_tokens(read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document, sources judged as hosts."""
    return quality_rules.judge_documents(read(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all vectors."""
    vectors = threshold_search.whole_vectors(read(spark, folder, "embeddings"))
    return threshold_search.top_matches(vectors, F.col("vec_id") % 20 == 0)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier one holds alike."""
    return line_dedup.without_repeated_lines(read(spark, folder, "documents")).select("doc_id", "text")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return site_templates.main_text(read(spark, folder, "pages"))


def encoded_document_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return byte_bpe.round_trip_digests(read(spark, folder, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document."""
    return simhash.near_duplicates(read(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labelled ones that are
    not held out."""
    docs = read(spark, folder, "documents")
    model = toxic_passages.fit_toxicity(docs, read(spark, folder, "labels"))
    scores = toxic_passages.score_toxicity(docs, model)
    return scores.select("doc_id", toxic_passages.held_out(F.col("doc_id")).alias("held_out"), "score", "predicted", "passages")


def documents_without_repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes or more
    that occur elsewhere, as sizes and a digest."""
    found = repeated_text.repeated_passages(read(spark, folder, "documents"))
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 4096."""
    return packing.pack_documents(read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return shingle_join.similar_documents(read(spark, folder, "documents"))


def language_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 firmest phrases of every language."""
    return phrases.collocations(read(spark, folder, "documents"))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Digest and proof of every document in the manifest of the table, and
    whether the proof holds for a copy of the table in which a fifth of the
    documents have lost their capital letters: those that the change leaves as
    they were are verified, the others are found out."""
    docs = read(spark, folder, "documents")
    row = lambda text: manifest.leaf_digest([F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text])
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    lower = F.translate("text", ascii_uppercase, ascii_lowercase)
    leaves = docs.select("doc_id", "source", row(F.col("text")).alias("leaf"), F.when(changed, row(lower)).otherwise(row(F.col("text"))).alias("claimed"))
    proof = F.sha2(F.translate(F.array_join("proof", ""), manifest.GAP, ""), 256).alias("proof_sha256")
    return manifest.proved_rows(leaves).select(
        "doc_id", "leaf", "subroot", "root", proof, "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )
