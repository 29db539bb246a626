"""Removal of lines that repeat, exactly or nearly, anywhere in a corpus.

Lines are compared by their character shingles. A MinHash signature per line,
cut into bands, finds the lines that may be alike; all lines that share a band
are then compared by their texts. Similar lines form components, and each keeps
one line.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import chain, combinations, groupby
from math import ceil
from operator import eq, itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from fiscalflow.llm.components import components
from fiscalflow.llm.frames import map_rows, stored, unused, utf8
from fiscalflow.operators.joins import spread_join

SHINGLE = 8
BANDS, ROWS = 10, 4
SIMILARITY = 0.8
#: Characters hashed at a time: few enough for a processor's cache.
AT_ONCE = 60_000
#: Lines whose shingles are counted in a table, and the cells of that table held at a time.
TABLE, AT_ONCE_CELLS = 512, 1_000_000
#: Lines, and bytes of text, in each part of a crowded bucket.
BUCKET, BUCKET_BYTES = 1024, 400_000

_random = np.random.default_rng(7)
_FACTORS = _random.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)


def line_bands(lines: list[str]) -> np.ndarray:
    """The band keys of every line, one row each. Lines must not be empty."""
    pad = "\n" * SHINGLE
    codes = np.frombuffer((pad.join(lines) + pad).encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.concatenate([[0], np.cumsum(np.fromiter(map(len, lines), np.int64, len(lines)))[:-1]])
    hashes = np.zeros(len(codes) - SHINGLE + 1, np.uint32)
    for k in range(SHINGLE):
        hashes *= np.uint32(0x01000193)
        hashes += codes[k : k + len(hashes)]
    hashes ^= hashes >> np.uint32(15)
    hashes *= np.uint32(0x85EBCA6B)
    hashes ^= hashes >> np.uint32(13)
    hashes = hashes[codes[: len(hashes)] != ord("\n")]
    keys = np.zeros((len(lines), BANDS), np.uint64)
    for f in range(BANDS * ROWS):
        lowest = np.minimum.reduceat(hashes * _FACTORS[f] + _SHIFTS[f], starts)
        band = keys[:, f // ROWS]
        band ^= lowest
        band *= np.uint64(0x9E3779B97F4A7C15)
        band ^= band >> np.uint64(29)
    return keys


def hashed_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, line_no, line, size, bands`` of every line with a word in it,
    where ``line`` is a hash of its text and ``size`` its bytes."""

    def make():
        def apply(batch):
            rows, numbers, lines = [], [], []
            for row, text in enumerate(utf8(batch["text"])):
                for number, line in enumerate(text.split(b"\n")):
                    if line and not line.isspace():
                        rows.append(row)
                        numbers.append(number)
                        lines.append(line)
            keys, at, size = [np.zeros((0, BANDS), np.uint64)], 0, 0
            for i, line in enumerate(lines):
                size += len(line)
                if size > AT_ONCE or i + 1 == len(lines):
                    keys.append(line_bands([x.decode("utf-8", "replace") for x in lines[at : i + 1]]))
                    at, size = i + 1, 0
            flat = np.concatenate(keys).view(np.int64).ravel()
            return {
                "doc_id": batch["doc_id"].take(pa.array(rows, pa.int64())), "line_no": numbers,
                "line": np.array([xxh3_64_intdigest(x) for x in lines], np.uint64).view(np.int64),
                "size": [len(x) for x in lines],
                "bands": pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, BANDS), pa.int32()), pa.array(flat)),
            }

        return apply

    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"), make, "doc_id long, line_no int, line long, size long, bands array<long>")


def shingle_number(shingle: str) -> int | str:
    """Eight characters as a number, if each fits into a byte."""
    return int.from_bytes(shingle.encode("latin-1"), "little") if max(shingle) < "\u0100" else shingle


def shingles(line: str) -> set[int | str]:
    padded = line + "\n" * (SHINGLE - 1)
    try:
        return set(np.ndarray((len(line),), "<u8", padded.encode("latin-1"), strides=(1,)).tolist())
    except UnicodeEncodeError:
        return {shingle_number(padded[i : i + SHINGLE]) for i in range(len(line))}


def shared_shingles(lines: list[str]) -> np.ndarray | None:
    """How many different shingles every two lines share; the diagonal has their
    numbers of shingles. None if the lines use more than 256 characters."""
    pad = "\n" * (SHINGLE - 1)
    text, end = pad.join(lines) + pad, ord("\n")
    try:
        codes = np.frombuffer(text.encode("latin-1"), np.uint8)
    except UnicodeEncodeError:
        characters = sorted(set(text))
        if len(characters) > 256:
            return None
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        codes, end = np.searchsorted(np.array(list(map(ord, characters)), np.uint32), points).astype(np.uint8), characters.index("\n")
    inside = np.flatnonzero(codes != end)
    found = np.ndarray((len(codes) - SHINGLE + 1,), "<u8", codes, strides=(1,))[inside]
    owners = np.repeat(np.arange(len(lines)), np.fromiter(map(len, lines), np.int64, len(lines)))
    order = np.argsort(found)
    found, owners = found[order], owners[order]
    column = np.concatenate([[0], np.cumsum(found[1:] != found[:-1])])
    shared, step = np.zeros((len(lines), len(lines))), AT_ONCE_CELLS // len(lines)
    for first in range(0, column[-1] + 1, step):
        part = slice(*np.searchsorted(column, [first, first + step]))
        has = np.zeros((len(lines), min(step, column[-1] + 1 - first)), np.float32)
        has[owners[part], column[part] - first] = 1
        shared += has @ has.T
    return shared


def alike_links(lines: list[str], parts: list[int], earlier: list[list[int]] | None = None) -> list[tuple[int, int]]:
    """Links ``(i, j)`` that connect the lines just as all pairs that are alike
    would, but with fewer links than lines. If the lines are of two parts, only
    lines of different parts are compared. ``earlier`` has the keys of each line
    in the bands before this one; lines that agree in one have met there and are
    not compared again.

    A few lines are compared by a table of their shingles, more by ``rare_pairs``."""
    keys = earlier or [[]] * len(lines)
    if len(lines) < 9 and all(any(map(eq, a, b)) for a, b in combinations(keys, 2)):
        return []
    apart = len(set(parts)) > 1
    root, group = list(range(len(lines))), {i: [i] for i in range(len(lines))}
    links = []

    def open_pair(i: int, j: int) -> bool:
        return root[i] != root[j] and not (apart and parts[i] == parts[j]) and not any(map(eq, keys[i], keys[j]))

    table = shared_shingles(lines) if len(lines) <= TABLE else None
    for i, j in rare_pairs(lines, open_pair) if table is None else table_pairs(table):
        if open_pair(i, j):
            links.append((i, j))
            kept, gone = sorted((root[i], root[j]), key=lambda r: -len(group[r]))
            for member in group[gone]:
                root[member] = kept
            group[kept] += group.pop(gone)
    return links


def table_pairs(shared: np.ndarray) -> list[tuple[int, int]]:
    """All pairs of lines that are alike by their ``shared_shingles``."""
    sizes = shared.diagonal()
    alike = shared >= SIMILARITY * (sizes[:, None] + sizes - shared)
    return np.argwhere(np.tril(alike, -1)).tolist()


def rare_pairs(lines: list[str], open_pair: Callable[[int, int], bool]) -> Iterator[tuple[int, int]]:
    """The pairs of lines that are alike and that ``open_pair`` wants compared.

    Lines that are alike share one of their rarest shingles: of ``n`` ranked by
    rarity, at most a fifth can be missing from the other line. Only lines that
    meet there are compared in full."""
    sets = [shingles(line) for line in lines]
    counts = Counter(chain.from_iterable(sets))
    rank = {x: i for i, x in enumerate(sorted(counts, key=counts.__getitem__))}
    holders: dict[int, list[int]] = defaultdict(list)
    for i, mine in enumerate(sets):
        rarest = sorted(map(rank.__getitem__, mine))[: len(mine) - ceil(SIMILARITY * len(mine)) + 1]
        for j in {j for x in rarest for j in holders[x]}:
            if open_pair(i, j):
                shared = len(mine & sets[j])
                if shared >= SIMILARITY * (len(mine) + len(sets[j]) - shared):
                    yield i, j
        for x in rarest:
            holders[x].append(i)


def linked_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links ``a, b`` between the lines of each bucket. Rows are ``bucket, i, j,
    own, line, line_text, earlier``, those of a bucket's parts ``i`` and ``j`` in a row."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    a, b = [], []
    for _, members in groupby(rows, itemgetter(0, 1, 2)):
        *_, parts, ids, texts, earlier = zip(*members)
        for i, j in alike_links(texts, parts, earlier):
            a.append(ids[i])
            b.append(ids[j])
        if len(a) >= 10_000:
            yield pa.RecordBatch.from_pydict({"a": a, "b": b})
            a, b = [], []
    if a:
        yield pa.RecordBatch.from_pydict({"a": a, "b": b})


def wanted_lines(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``line, line_text, bands`` for the places in ``wanted`` (``doc_id,
    line_no, line, bands``). Each text is split once, however many lines it gives."""

    def make():
        def apply(batch):
            found, texts = [], []
            for text, places in zip(utf8(batch["text"]), batch["places"].to_pylist()):
                lines = text.split(b"\n")
                found += places
                texts += [lines[x["line_no"]].decode("utf-8", "replace") for x in places]
            return {"line": [x["line"] for x in found], "line_text": texts, "bands": [x["bands"] for x in found]}

        return apply

    places = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("line_no", "line", "bands")).alias("places"))
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return map_rows(texts.join(places, "doc_id").select("text", "places"), make, "line long, line_text string, bands array<long>")


def similar_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Links ``a, b`` between hashes of different lines that connect all lines
    that are alike and share a band's bucket. Buckets of several bands that hold
    the same lines count once. A crowded bucket is dealt into parts, and every
    two parts meet in a group of their own."""
    distinct = stored(
        lines.groupBy("line").agg(
            F.min(F.struct("doc_id", "line_no")).alias("place"), F.first("size").alias("size"), F.first("bands").alias("bands")
        ),
        "lines",
    )
    # The keys are shuffled once, for counting and for the join with the counts: both read all columns.
    keyed = distinct.select("line", "size", F.posexplode("bands").alias("band", "key")).where("key IS NOT NULL").repartition("band", "key")
    buckets = keyed.groupBy("band", "key").agg(
        F.count("*").alias("n"), F.sum("size").alias("size"), F.bit_xor(F.xxhash64("line")).alias("bucket")
    ).where("n > 1")
    buckets = buckets.groupBy("bucket", "n", "size").agg(F.min(F.struct("band", "key")).alias("at")).select(
        "bucket", "at.*", F.ceil(F.greatest(F.col("n") / BUCKET, F.col("size") / BUCKET_BYTES)).alias("parts")
    )
    met = stored(keyed.join(buckets, ["band", "key"]).select("bucket", "band", "parts", "line", "size"), "lines")
    wanted = met.select("line").distinct().join(distinct, "line").select("line", "place.*", "bands")
    texts = stored(wanted_lines(docs, wanted).dropDuplicates(["line"]), "lines")
    own = F.pmod(F.xxhash64("line"), F.col("parts"))
    dealt = met.join(texts, "line").select(
        "bucket", "line", "line_text", F.slice("bands", 1, F.col("band")).alias("earlier"), own.alias("own"), F.explode(F.expr("sequence(0L, parts - 1)")).alias("other")
    )
    group = ["bucket", "i", "j"]
    dealt = dealt.select("bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "line", "line_text", "earlier")
    return dealt.repartition(*group).sortWithinPartitions(*group).mapInArrow(linked_lines, "a long, b long")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, gone``: the numbers of the lines, from 0, that repeat an
    earlier line of the corpus, for the documents that have any."""
    lines = stored(hashed_lines(docs), "lines").where("doc_id IS NOT NULL")
    found = components(similar_lines(docs, lines), "lines")
    classed = stored(
        lines.select("doc_id", "line_no", "line").join(found, F.col("line") == F.col("node"), "left")
        .select("doc_id", "line_no", F.coalesce("component", "line").alias("class")), "lines",
    )
    firsts = classed.groupBy("class").agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.count("*").alias("n")).where("n > 1")
    repeated = spread_join(classed, stored(firsts, "lines"), "class", "n").where(F.struct("doc_id", "line_no") != F.col("first"))
    return repeated.groupBy("doc_id").agg(F.collect_set("line_no").alias("gone"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns, less the repeated lines in ``text``. Of
    the lines that are equal or alike (a Jaccard similarity of their character
    shingles of 0.8 or more, links taken together), the first by ``doc_id`` and
    position stays.

    Lines end at ``\\n``. Blank lines stay, as do all lines of rows without a
    ``doc_id``. A null text stays null. Repeated rows count as one document.
    """
    key, gone, columns = unused(docs, "gone_id"), unused(docs, "gone"), docs.columns
    found = repeated_lines(docs).select(F.col("doc_id").alias(key), F.col("gone").alias(gone))

    def make():
        def apply(batch):
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            for row, numbers in enumerate(batch[gone].to_pylist()):
                if numbers and texts[row] is not None:
                    lost = set(numbers)
                    texts[row] = b"\n".join([line for i, line in enumerate(texts[row].split(b"\n")) if i not in lost])
            return {c: batch[c] for c in columns} | {"text": pa.array(texts, pa.binary()).cast(pa.string())}

        return apply

    return map_rows(docs.join(found, docs["doc_id"] == F.col(key), "left").drop(key), make, docs.schema)
