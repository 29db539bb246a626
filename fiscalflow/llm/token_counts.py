"""Token counts of whole documents by a two-tier lookup in the map tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalflow.llm.frames import map_rows, utf8
from fiscalflow.llm.word_pieces import frequent_lengths, read_tokenizer, worker_cache


#: Texts, characters of each and words that the table of frequent words is made of.
SAMPLE, SAMPLE_CHARACTERS, FREQUENT = 2000, 5000, 50_000


def frequent_words(docs: DataFrame) -> list[str]:
    """The most frequent words in the beginnings of a few texts. They only decide
    what is looked up in the first table, not what is counted."""
    beginnings = docs.select(F.substring("text", 1, SAMPLE_CHARACTERS).alias("text")).limit(SAMPLE)
    words = beginnings.select(F.explode(F.split("text", r"[ \t-\r]+")).alias("word")).where("word <> ''")
    return [r["word"] for r in words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(FREQUENT).collect()]


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every document.

    A table with the token counts of words that are frequent in a sample is
    broadcast; it has at most ``FREQUENT`` words. Other words are encoded once
    per worker and cached. Nothing is shuffled: each document is counted in
    the task that reads it.

    A null or empty text has no tokens. Repeated rows are counted each.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    sc = docs.sparkSession.sparkContext
    model = read_tokenizer(tokenizer_path)
    shared = sc.broadcast((model, frequent_lengths(model, frequent_words(docs))))

    def make():
        lengths = worker_cache("lengths", shared.value[0], len, shared.value[1])

        def apply(batch):
            texts = utf8(batch["text"])
            counts = [sum(map(lengths.__getitem__, t.split())) for t in texts]
            return {
                "doc_id": batch["doc_id"],
                "n_bytes": [len(t) for t in texts],
                "n_tokens": counts,
                "over_limit": [n > limit for n in counts],
            }

        return apply

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(docs.select("doc_id", "text"), make, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")
