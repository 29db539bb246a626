"""Quality rules for documents, judged together with the host they come from.

Every document is first held against simple rules of its own. A host's rate of
failing documents then decides over the rest of its documents. Rates of hosts
with few documents say little, so each is shrunk towards the rate of all hosts
by a beta prior fitted to the spread of the observed rates.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalflow.llm.frames import map_rows, stored, utf8

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\x0b\x0c\r"
WINDOW = 8


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a run of ``window`` words which the text holds twice
    or more, its first occurrence included. Runs are numbered by joining the
    numbers of two shorter runs, so equal numbers mean equal runs."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    number = {w: i for i, w in enumerate(dict.fromkeys(words))}
    if len(number) == len(words):
        return 0
    ids, length = np.fromiter(map(number.__getitem__, words), np.int64, len(words)), 1
    while length < window:
        step = min(length, window - length)
        _, ids = np.unique(ids[:-step] * len(words) + ids[step:], return_inverse=True)
        length += step
    repeated = np.bincount(ids)[ids] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += repeated
    edges[window : window + n] -= repeated
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    return len(lines) - len(set(lines))


def document_measures(docs: DataFrame, host: str) -> DataFrame:
    """The measures of every whole text and whether it fails the rules."""

    def make():
        def apply(batch):
            columns = {c: [] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")}
            for text in utf8(batch["text"]):
                words = text.split()
                n, repeats = len(words), repeated_words(words)
                solid = text.translate(None, SPACES)
                found = (
                    n, len(solid.decode("utf-8", "replace")), len(solid) - len(solid.translate(None, SYMBOLS)),
                    repeated_lines(text), repeats, n < 20 or 100 * repeats > 30 * n,
                )
                for column, x in zip(columns.values(), found):
                    column.append(x)
            return columns | {"doc_id": batch["doc_id"], "host": batch["host"]}

        return apply

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(
        docs.select("doc_id", "text", F.col(host).cast("string").alias("host")), make,
        f"doc_id {kind}, host string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean",
    )


def host_verdicts(measures: DataFrame, max_rate: float) -> DataFrame:
    """``host, host_rate, host_rejected`` from the documents' failures.

    The prior's mean is the failure rate of all documents. Its weight, in
    documents, comes from how much more the hosts' rates vary than chance
    alone would make them (method of moments), and is at least one."""
    hosts = measures.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failed"))
    total = hosts.agg(
        F.sum("n").alias("n"), F.sum("failed").alias("failed"), F.count("*").alias("hosts"), F.sum(F.col("n").cast("double") * F.col("n")).alias("n2"),
        F.sum(F.col("failed").cast("double") * F.col("failed") / F.col("n")).alias("f2"),
    )
    mean = F.col("failed") / F.col("n")
    between = F.col("f2") - F.col("n") * mean * mean - (F.col("hosts") - 1) * mean * (1 - mean)
    spread = between / F.nullif(F.col("n") - F.col("n2") / F.col("n"), F.lit(0.0))
    weight = F.greatest(F.lit(1.0), F.least(F.lit(1e6), F.coalesce(mean * (1 - mean) / F.nullif(F.greatest(spread, F.lit(0.0)), F.lit(0.0)) - 1, F.lit(1e6))))
    prior = total.select(mean.alias("mean"), weight.alias("weight"))
    rate = (F.col("failed") + F.col("mean") * F.col("weight")) / (F.col("n") + F.col("weight"))
    # The prior is one row, whatever the number of hosts.
    return hosts.join(F.broadcast(prior)).select("host", rate.alias("host_rate"), (rate > max_rate).alias("host_rejected"))


def judge_documents(docs: DataFrame, host: str = "source", max_rate: float = 0.5) -> DataFrame:
    """One row per document: its measures, ``base_failed``, ``host_rate`` and
    ``kept``, which is false if the document fails the rules or if its host's
    shrunk failure rate exceeds ``max_rate``.

    Words are separated by ASCII white space. A null or empty text has no
    words and fails. Documents without a host form a host of their own.
    Repeated rows count each. Columns other than ``doc_id``, ``text`` and the
    host are ignored.
    """
    measures = stored(document_measures(docs, host), "quality")
    verdicts = host_verdicts(measures, max_rate).withColumnRenamed("host", "verdict_host")
    return measures.join(verdicts, F.col("host").eqNullSafe(F.col("verdict_host"))).select(
        *[c for c in measures.columns if c != "host"], "host_rate", (~F.col("base_failed") & ~F.col("host_rejected")).alias("kept")
    )
