"""Removal of long passages that occur more than once in a corpus.

Suffixes are ranked by prefix doubling: positions whose first 16 bytes are equal
share a rank, and the ranks of a position and of the one behind those bytes
together give its rank for 32 bytes, then for 64. A position whose rank is unique
cannot repeat and drops out, so each round ranks fewer.

Ranking every byte would be wasteful. Two equal passages have their smallest
hash at the same place, so only such places, the anchors, are ranked. Around
the anchors whose rank is still shared after the last doubling, all windows of
the wanted length are compared.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalflow.llm.frames import map_rows, stored, unused, utf8

WINDOW = 200
#: Bytes that the first rank stands for, and those after each doubling.
LENGTHS = (16, 32, 64)
STEP = LENGTHS[0]
#: An anchor lies in the first bytes of a window, with all that its last rank stands for.
REACH = WINDOW - LENGTHS[-1]
#: Bytes hashed at a time; bounds a task's memory whatever the texts' length.
AT_ONCE = 1 << 20
#: Anchors compared in one task at a time.
GROUP = 8192

_BYTES = np.random.default_rng(11).integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.full(AT_ONCE + 2 * WINDOW, _BASE, np.uint64))
_INVERSE = np.cumprod(np.full(AT_ONCE + 2 * WINDOW, pow(_BASE, -1, 1 << 64), np.uint64))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def prefix_sums(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * _POWERS[: len(data)], out=sums[1:])
    return sums


def hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the bytes from ``starts`` to ``ends``; equal bytes have equal
    hashes wherever they stand."""
    return _mixed((sums[ends] - sums[starts]) * _INVERSE[starts])


def window_minima(keys: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours, from running minima to both
    sides of fixed blocks."""
    n = len(keys) - width + 1
    padded = np.full(-(-len(keys) // width) * width, np.iinfo(keys.dtype).max, keys.dtype)
    padded[: len(keys)] = keys
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def anchors(ends: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, ...]:
    """The anchors in ``data``, texts one after another that end at ``ends``:
    their places, the first and last window that each is the anchor of, and
    hashes of all its windows together, of its first step and of what each
    doubling adds to it."""
    found = [[np.empty(0, np.int64)] for _ in range(3)] + [[np.empty(0, np.uint64)] for _ in range(1 + len(LENGTHS))]
    for at in range(0, max(len(data) - WINDOW + 1, 0), AT_ONCE):
        part = data[at : at + AT_ONCE + WINDOW - 1]
        sums = prefix_sums(part)
        step = np.arange(len(part) - STEP + 1)
        rank = hashes(sums, step, step + STEP)
        starts = np.arange(len(part) - WINDOW + 1)
        keys = rank & np.uint64(0xFFFFFFFF00000000) | step.astype(np.uint64)
        lowest = window_minima(keys[: len(starts) + REACH], REACH + 1)
        starts = starts[starts + at + WINDOW <= ends[np.searchsorted(ends, starts + at, "right")]]
        places = (lowest[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        # Neighbouring windows share an anchor, so every anchor has one run of windows.
        edge = np.flatnonzero(np.diff(places, prepend=-1))
        last = starts[np.append(edge[1:], len(starts)) - 1] if len(edge) else starts
        places, first = places[edge], starts[edge]
        added = [hashes(sums, places + a, places + b) for a, b in zip(LENGTHS, LENGTHS[1:])]
        for column, x in zip(found, (places + at, first + at, last + at, hashes(sums, first, last + WINDOW), rank[places], *added)):
            column.append(x)
    return tuple(map(np.concatenate, found))


def text_anchors(docs: DataFrame) -> DataFrame:
    """``doc_id, place, most, least, rank, next_16, next_32, whole``: the anchors
    of every text, ranked by their first step, with the ranks of the positions 16
    and 32 bytes behind, for as many bytes.
    The windows of an anchor begin from ``most`` to ``least`` bytes ahead of
    it; ``whole`` is a hash of all they cover."""

    def make():
        def apply(batch):
            texts = utf8(batch["text"])
            ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
            places, first, last, whole, rank, *added = anchors(ends, np.frombuffer(b"".join(texts), np.uint8))
            row = np.searchsorted(ends, places, "right")
            begin = np.concatenate([[0], ends])[row]
            return {
                "doc_id": batch["doc_id"].take(pa.array(row)), "place": places - begin, "most": places - first, "least": places - last,
                "rank": rank.view(np.int64), "whole": whole.view(np.int64),
            } | {f"next_{n}": (x >> np.uint64(33)).astype(np.int64) for n, x in zip(LENGTHS, added)}

        return apply

    return map_rows(docs.select("doc_id", "text"), make, "doc_id long, place int, most short, least short, rank long, next_16 int, next_32 int, whole long")


def shared(positions: DataFrame) -> DataFrame:
    """The positions whose rank occurs more than once."""
    return positions.join(positions.groupBy("rank").agg(F.count("*").alias("n")).where("n > 1").drop("n"), "rank", "left_semi")


def matched_offsets(rank: np.ndarray, most: np.ndarray, least: np.ndarray, context: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For every anchor the least and greatest number of bytes ahead of it at
    which one of its windows equals that of another anchor; greatest -1 if none
    does. ``context`` holds the bytes of all its windows."""
    n = len(context)
    lengths = np.fromiter(map(len, context), np.int64, n)
    wide = np.zeros((REACH + WINDOW, n), np.uint8)
    row = np.repeat(np.arange(n), lengths)
    wide[np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + np.repeat(REACH - most, lengths), row] = np.frombuffer(b"".join(context), np.uint8)
    sums = np.zeros((len(wide) + 1, n), np.uint64)
    np.cumsum(_BYTES[wide] * _POWERS[: len(wide), None], axis=0, out=sums[1:])
    low, high = np.full(n, REACH + 1), np.full(n, -1)
    ranks = rank.view(np.uint64) * np.uint64(_BASE)
    for offset in range(REACH + 1):
        start = REACH - offset
        own = np.flatnonzero((most >= offset) & (least <= offset))
        if len(own) < 2:
            continue
        keys = _mixed((sums[start + WINDOW, own] - sums[start, own]) * _INVERSE[start]) ^ ranks[own]
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        twice = own[order[np.append(same, False) | np.append(False, same)]]
        low[twice] = np.minimum(low[twice], offset)
        high[twice] = offset
    return low, high


def copied_spans(places: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Settle the anchors whose windows all recur around another anchor of the
    same rank, as within copied passages. Returns their spans, and one anchor of
    each kind where a rank has several kinds, for these must be compared."""
    kind = ["rank", "whole", "most", "least"]
    kinds = places.groupBy(*kind).agg(F.min(F.struct("doc_id", "place")).alias("one"), F.count("*").alias("n"))
    copied = places.join(kinds.where("n > 1").select(*kind), kind, "left_semi")
    spans = copied.select("doc_id", (F.col("place") - F.col("most")).cast("long").alias("from"), (F.col("place") - F.col("least") + WINDOW).cast("long").alias("to"))
    return spans, shared(kinds.select("one.*", "most", "least", "rank"))


def repeated_spans(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``doc_id, from, to`` of the bytes around each anchor that lie in a
    repeated window. Anchors of many ranks are compared together; a rank with
    more than ``GROUP`` anchors is dealt into parts, every two of which meet."""
    count = places.groupBy("rank").agg(F.count("*").alias("n"))
    crowded = count.where(F.col("n") > GROUP).select("rank", F.ceil(F.col("n") / GROUP).alias("parts"))
    groups = places.count() // GROUP + 1
    by_doc = places.groupBy(F.col("doc_id").alias("place_id")).agg(F.collect_set(F.struct("place", "most", "least", "rank")).alias("anchor_places"))

    def make():
        def apply(batch):
            rows, found, context = [], [], []
            for row, (text, places) in enumerate(zip(utf8(batch["text"]), batch["anchor_places"].to_pylist())):
                rows.extend([row] * len(places))
                found.extend(places)
                context.extend([text[x["place"] - x["most"] : x["place"] - x["least"] + WINDOW] for x in places])
            columns = {c: [x[c] for x in found] for c in ("place", "most", "least", "rank")}
            return columns | {"doc_id": batch["doc_id"].take(pa.array(rows, pa.int64())), "context": context}

        return apply

    around = map_rows(
        docs.join(by_doc, docs["doc_id"] == F.col("place_id")), make, "doc_id long, place int, most short, least short, rank long, context binary"
    )
    dealt = around.join(crowded, "rank", "left").withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn(
        "own", F.pmod(F.xxhash64("doc_id", "place"), F.col("parts"))
    ).withColumn("other", F.explode(F.expr("sequence(0L, parts - 1)")))
    alone = F.when(F.col("parts") > 1, F.col("rank")).otherwise(F.lit(0))
    keys = [F.pmod(F.xxhash64("rank"), F.lit(groups)).alias("group"), alone.alias("alone"), F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")]

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        columns = [group[c].to_numpy(np.int64) for c in ("rank", "most", "least")]
        low, high = matched_offsets(*columns, list(group["context"]))
        found = pd.DataFrame({"doc_id": group["doc_id"], "from": group["place"] - high, "to": group["place"] - low + WINDOW})
        return found[high >= 0]

    return dealt.groupBy(*keys).applyInPandas(compare, "doc_id long, `from` long, `to` long")


def with_spans(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with the repeated spans of each text in the column ``name``."""
    known = docs.where("doc_id IS NOT NULL")
    positions = text_anchors(known)
    for length in LENGTHS[:-1]:
        positions = stored(shared(positions).withColumn("rank", F.xxhash64("rank", f"next_{length}")).drop(f"next_{length}"), "suffixes")
    copied, places = copied_spans(stored(shared(positions), "suffixes"))
    key = unused(docs, "span_id")
    spans = repeated_spans(known, stored(places, "suffixes")).unionByName(copied).groupBy(F.col("doc_id").alias(key)).agg(F.collect_set(F.struct("from", "to")).alias(name))
    # The texts are needed before and after the comparison; both joins take the same columns and rows, so they are shuffled once.
    found = known.join(spans, known["doc_id"] == F.col(key), "left").drop(key)
    return found.unionByName(docs.where("doc_id IS NULL").withColumn(name, F.lit(None).cast(found.schema[name].dataType)))


def cut(text: bytes, spans: list[dict] | None) -> tuple[bytes, list[dict]]:
    """What is left of a text without the spans, and the spans merged."""
    merged: list[dict] = []
    for span in sorted(spans or (), key=lambda s: s["from"]):
        if merged and span["from"] <= merged[-1]["to"]:
            merged[-1]["to"] = max(span["to"], merged[-1]["to"])
        else:
            merged.append(dict(span))
    edges = [0, *(x for s in merged for x in (s["from"], s["to"])), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])), merged


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, kept, n_bytes, removed`` of every document: the bytes that are
    left and the spans that are gone, as ``from`` and ``to`` in the original.

    A byte goes if any ``WINDOW`` bytes around it, within the document, also
    start somewhere else in the corpus, be it in the same document. All
    occurrences go, the first included. Null texts count as empty. Repeated
    rows are copies of each other. Rows without a ``doc_id`` stay whole. Other
    columns are ignored.
    """

    def make():
        def apply(batch):
            texts = utf8(batch["text"])
            results = [cut(t, s) for t, s in zip(texts, batch["spans"].to_pylist())]
            return {"doc_id": batch["doc_id"], "kept": [k for k, _ in results], "n_bytes": [len(t) for t in texts], "removed": [r for _, r in results]}

        return apply

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(
        with_spans(docs.select("doc_id", "text"), "spans"), make,
        f"doc_id {kind}, kept binary, n_bytes long, removed array<struct<`from`: long, `to`: long>>",
    )


def without_repeated_text(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns, less the passages in ``text`` that
    :func:`repeated_passages` finds. A character that is cut in two goes too. A
    null text stays null."""
    spans, columns = unused(docs, "spans"), docs.columns

    def make():
        def apply(batch):
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            left = [t if not s else cut(t, s)[0].decode("utf-8", "ignore").encode() for t, s in zip(texts, batch[spans].to_pylist())]
            return {c: batch[c] for c in columns} | {"text": pa.array(left, pa.binary()).cast(pa.string())}

        return apply

    return map_rows(with_spans(docs, spans), make, docs.schema)
