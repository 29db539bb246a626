"""Collocations: phrases whose words occur together more often than apart.

Frequent phrases are mined by partitioning. Each shard, about a megabyte of text,
is mined completely with its share of the wanted support. What is frequent in the
corpus must be so in a shard, so the phrases that shards report are all there can
be. They are then counted exactly in the whole corpus.

A phrase cannot be more frequent than its parts. So words are mined first, then
pairs of frequent words, then longer phrases made of frequent pairs. Mining works
on hashes, and what is known to be frequent is kept in a bitmap of fixed size,
where a clash costs time but no phrase.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from fiscalflow.llm.frames import map_rows, stored

LONGEST = 4
#: Bytes of text in a shard; bounds a task's memory.
SHARD = 1_000_000
#: Phrases that a task hands on together.
ROWS = 50_000
#: The bitmap of frequent phrases has 2 ** BITS bits.
BITS = 27

SEPARATOR = re.compile(rb"[.,;:!?\n-\r]")
_KIND = np.zeros(256, np.uint8)
_KIND[list(b" \t")] = 1
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = 2
_MASK = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


class Shard:
    """The words of a text: where they begin and end, their hashes, and how many
    words from each on belong to one piece, up to the longest phrase."""

    def __init__(self, text: bytes, seed: int):
        self.text = text.lower()
        data = np.frombuffer(self.text + bytes(8), np.uint8)
        kind = _KIND[data]
        kind[-8:] = 2
        word = (kind == 0).view(np.int8)
        edge = np.diff(word, prepend=np.int8(0))
        self.starts, self.ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        # Eight bytes at a time; the words that are longer go on.
        eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        left = self.ends - self.starts
        self.words = left.astype(np.uint64) + np.uint64(seed)
        at, going = self.starts, np.arange(len(left))
        while len(going):
            self.words[going] = _mixed(self.words[going] * _ODD + (eights[at] & _MASK[np.minimum(left, 8)]))
            more = left > 8
            going, at, left = going[more], at[more] + 8, left[more] - 8
        breaks = np.cumsum(kind == 2, dtype=np.int32)[self.starts]
        self.run = np.ones(len(breaks), np.int8)
        for k in range(1, LONGEST):
            self.run[:-k] += breaks[k:] == breaks[:-k]

    def phrases(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For every length from 1 on, the hashes of the phrases that begin at
        each word, and which of them lie within a piece."""
        found = self.words
        yield found, self.run > 0
        for k in range(1, LONGEST):
            n = max(len(self.words) - k, 0)
            found = _mixed(found[:n] * _ODD + self.words[k:])
            yield found, self.run[:n] > k


def shards(batch: pa.RecordBatch, most: int) -> Iterator[tuple[str, int, Shard]]:
    """The texts of a batch by language, in shards of about ``most`` bytes, with
    the language and the number of texts. A longer text is cut between pieces.
    Texts are taken from the batch one by one, not all copied at once."""
    langs = ["und" if x is None else x for x in batch["lang"].to_pylist()]
    texts = batch["text"]
    for lang, members in groupby(sorted(range(len(langs)), key=langs.__getitem__), langs.__getitem__):
        seed = xxh3_64_intdigest(lang)
        held, size = [], 0
        for i in members:
            text = texts[i].as_buffer().to_pybytes() if texts[i].is_valid else b""
            while len(text) > most and (end := SEPARATOR.search(text, most)):
                yield lang, 0, Shard(text[: end.end()], seed)
                text = text[end.end() :]
            held.append(text)
            size += len(text)
            if size >= most:
                yield lang, len(held), Shard(b"\n".join(held), seed)
                held, size = [], 0
        if held:
            yield lang, len(held), Shard(b"\n".join(held), seed)


def marked(bitmap: np.ndarray, phrases: np.ndarray) -> np.ndarray:
    at = phrases >> np.uint64(64 - BITS)
    return (bitmap[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def mined(docs: DataFrame, texts: int, support: int, lengths: tuple[int, ...], bitmap: np.ndarray, shard_bytes: int) -> DataFrame:
    """``phrase`` for the hashes of all phrases of the given ``lengths`` that may
    occur ``support`` times, if their parts of one word less than the shortest
    length may, as ``bitmap`` says.

    A shard reports a phrase that it has at least as often as its share of the
    support asks, less what it would have kept back. What all shards together may
    keep back is reported under the phrase 0."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)
    part = min(lengths) - 1

    def make():
        def apply(batch):
            for _, members, shard in shards(batch, shard_bytes):
                kept = max(-(-support * members // texts) - 1, 0)
                yield {"phrase": [0], "n": [kept]}
                for length, (found, wanted) in enumerate(shard.phrases(), 1):
                    if length == part:
                        known = wanted & marked(shared.value, found)
                    if length in lengths:
                        if part:
                            known = known[:-1] & known[1:]
                            wanted = wanted & known
                        distinct, n = np.unique(found[wanted], return_counts=True)
                        yield {"phrase": distinct[n > kept].view(np.int64), "n": n[n > kept] - kept}
                    if length == max(lengths):
                        break

        return apply

    found = stored(map_rows(docs, make, "phrase long, n long").groupBy("phrase").agg(F.sum("n").alias("n")), "phrases")
    kept = found.where("phrase = 0").select("n").first()
    return found.where(F.col("n") >= support - (kept["n"] if kept else 0)).select("phrase")


def with_phrases(bitmap: np.ndarray, phrases: DataFrame) -> np.ndarray:
    """``bitmap`` with the bits of ``phrases`` set. Spark sets the bits of every
    64 places together, so what is collected is never larger than the bitmap."""
    at = F.shiftrightunsigned("phrase", 64 - BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), at.bitwiseAND(F.lit(63)).cast("int"))
    found = phrases.groupBy(F.shiftrightunsigned(at, 6).alias("place")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bitmap = bitmap.copy()
    bitmap[found["place"].to_numpy()] |= found["bits"].to_numpy().view(np.uint64)
    return bitmap


def counted(docs: DataFrame, bitmap: np.ndarray, shard_bytes: int) -> DataFrame:
    """``lang, words, phrase, n``: how often the phrases in ``bitmap`` occur, and
    as the phrase of no words, how many words there are."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def make():
        def apply(batch):
            for lang, _, shard in shards(batch, shard_bytes):
                yield {"lang": [lang], "words": [0], "phrase": [""], "n": [len(shard.words)]}
                for length, (found, wanted) in enumerate(shard.phrases(), 1):
                    places = np.flatnonzero(wanted)
                    places = places[marked(shared.value, found[places])]
                    _, first, n = np.unique(found[places], return_index=True, return_counts=True)
                    begins = places[first]
                    for at in range(0, len(begins), ROWS):
                        some = begins[at : at + ROWS]
                        texts = [shard.text[a:b] for a, b in zip(shard.starts[some].tolist(), shard.ends[some + length - 1].tolist())]
                        if length > 1:
                            texts = [b" ".join(text.split()) for text in texts]
                        phrase = pa.array(texts, pa.binary()).cast(pa.string())
                        yield {"lang": [lang] * len(some), "words": np.full(len(some), length), "phrase": phrase, "n": n[at : at + ROWS]}

        return apply

    found = map_rows(docs, make, "lang string, words int, phrase string, n long")
    return found.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, support: int, shard_bytes: int = SHARD) -> DataFrame:
    """``lang, words, phrase, n`` of all phrases of up to ``LONGEST`` words that
    occur ``support`` times or more in a language, single words included. The
    phrase of no words has the number of all words."""
    docs = docs.select("lang", "text")
    texts = max(docs.count(), 1)
    bitmap = np.zeros(1 << BITS - 6, np.uint64)
    for lengths in ((1,), (2,), tuple(range(3, LONGEST + 1))):
        bitmap = with_phrases(bitmap, mined(docs, texts, support, lengths, bitmap, shard_bytes))
    return stored(counted(docs, bitmap, shard_bytes).where((F.col("n") >= support) | (F.col("words") == 0)), "phrases")


def collocations(docs: DataFrame, support: int = 30, top: int = 2000, covered: int = 80, shard_bytes: int = SHARD) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of two to
    four words of every language by how firmly their words belong together.

    A phrase that occurs ``a`` times is cut in two, into parts that occur ``l``
    and ``r`` times; its score is ``2000000 * a / (l + r)``, rounded down, where
    the cut lies that gives the least, the first of equal ones. Phrases that occur
    fewer than ``support`` times do not count, nor do those that lie within a
    longer one with at least ``covered`` percent of their occurrences. ``n`` is
    the number of words in the language. Equal scores are ranked by ``a``, then
    by the phrase.

    Phrases end at ``.,;:!?`` and at line breaks; words are separated by spaces
    and tabs; letters A-Z count as lower case. A null language is ``und``, and a
    null text is empty. Repeated rows count each. An empty table gives no rows.
    Other columns are ignored.
    """
    counts = frequent_phrases(docs, support, shard_bytes)
    phrases = counts.where("words > 1").select("lang", "words", "phrase", F.col("n").alias("a"))
    cut = phrases.withColumn("k", F.explode(F.expr("sequence(1, words - 1)"))).select(
        "lang", "phrase", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("left"), F.expr("substring_index(phrase, ' ', k - words)").alias("right")
    )
    part = counts.where("words > 0")
    cut = cut.join(part.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cut = cut.join(part.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    score = F.expr("(2000000BD * cast(a as decimal(20, 0))) div (cast(l as decimal(20, 0)) + r)").alias("score")
    scored = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*")
    inner = "flatten(transform(sequence(2, words - 1), m -> transform(sequence(1, words - m + 1), i -> array_join(slice(split(phrase, ' '), i, m), ' '))))"
    longer = phrases.where("words > 2").select("lang", "a", F.explode(F.expr(inner)).alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    inside = F.col("longer").cast("decimal(20, 0)") * 100 >= F.col("a").cast("decimal(20, 0)") * covered
    left = scored.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | ~inside)
    # Each language is ranked in parts first, so that no task gets all phrases of one.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    for group in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(256))], ["lang"]):
        left = left.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= top)
    words = counts.where("words = 0").select("lang", "n")
    return left.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
