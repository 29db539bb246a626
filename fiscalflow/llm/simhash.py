"""Near-duplicate documents by SimHash fingerprints.

Similar texts have fingerprints that differ in few bits. Fingerprints within
the radius must agree on two whole parts of the 64 bits when these are cut
into two parts more than bits may differ, so each is looked up under all pairs
of parts. The fingerprints of such a bucket are compared bit-sliced: one long
integer per bit position holds that bit of all of them, and a few more count
the differences of all of them at once. A fingerprint leaves the count as soon
as it differs in too many bits, and the count ends when none is left.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fiscalflow.llm.components import components
from fiscalflow.llm.frames import map_rows, stored, utf8
from fiscalflow.operators.joins import spread_join

SEED = 42
BUCKET = 4096


def fingerprint(text: bytes, shingle: int = 4) -> int:
    """A bit is set if it is set in over half of the hashes of the text's word
    shingles. Letters A-Z count as lower case; a text of fewer words is one
    shingle, and one without words has the fingerprint zero."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle:
        return xxh64_intdigest(line, SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-shingle] + 1]).tolist()
    hashes = np.array([xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts, ends[shingle - 1 :].tolist())], ">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        ones += np.unpackbits(hashes[at : at + 65_536].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def near_links(prints: list[int], radius: int) -> list[tuple[int, int]]:
    """Links ``(i, j)`` that connect the fingerprints of a list just as all
    pairs within ``radius`` bits would, but with fewer links than members."""
    n = len(prints)
    lanes = np.array(prints, "<u8").view(np.uint8).reshape(n, 8)
    planes = [int.from_bytes(p.tobytes(), "little") for p in np.packbits(np.unpackbits(lanes, axis=1, bitorder="little").T, axis=1, bitorder="little")]
    width = (radius + 1).bit_length()
    # Counters start so that the first difference beyond the radius overflows them.
    start = (1 << width) - 1 - radius
    group = {i: 1 << i for i in range(n)}
    root = list(range(n))
    links = []
    for i in range(n - 1):
        live = (1 << n) - (1 << (i + 1)) & ~group[root[i]]
        counters = [live if start >> k & 1 else 0 for k in range(width)]
        mine = prints[i]
        for bit, plane in enumerate(planes):
            if not live:
                break
            carry = (~plane if mine >> bit & 1 else plane) & live
            for k in range(width):
                counters[k], carry = counters[k] ^ carry, counters[k] & carry
            live &= ~carry
        while live:
            j = (live & -live).bit_length() - 1
            links.append((i, j))
            kept, gone = sorted((root[i], root[j]))
            members = group.pop(gone)
            group[kept] |= members
            live &= ~group[kept]
            while members:
                low = members & -members
                root[low.bit_length() - 1] = kept
                members ^= low
    return links


def linked_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` between the ids of ``print, id`` (one row per distinct
    fingerprint). A bucket with more than ``BUCKET`` fingerprints is dealt into
    parts, and every two parts meet in a task of their own."""
    parts = radius + 2
    edges = [64 * i // parts for i in range(parts + 1)]
    mask = lambda i: (1 << edges[i + 1]) - (1 << edges[i])
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    keys = [F.struct(F.lit(n).alias("pair"), F.col("print").bitwiseAND(F.lit(signed(mask(i) | mask(j)))).alias("bits")) for n, (i, j) in enumerate(combinations(range(parts), 2))]
    keyed = prints.select("print", "id", F.explode(F.array(*keys)).alias("key")).select("print", "id", "key.*")
    crowded = keyed.groupBy("pair", "bits").agg(F.count("*").alias("n")).where("n > 1").select(
        "pair", "bits", F.ceil(F.col("n") / BUCKET).alias("parts")
    )
    own = F.pmod(F.xxhash64("print"), F.col("parts"))
    met = keyed.join(crowded, ["pair", "bits"]).select(
        "pair", "bits", "print", "id", own.alias("own"), F.explode(F.expr("sequence(0L, parts - 1)")).alias("other")
    )
    buckets = met.groupBy("pair", "bits", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).agg(
        F.collect_list("print").alias("prints"), F.collect_list("id").alias("ids")
    )

    def make():
        def apply(batch):
            a, b = [], []
            for prints, ids in zip(batch["prints"].to_pylist(), batch["ids"].to_pylist()):
                for i, j in near_links([p & (1 << 64) - 1 for p in prints], radius) if len(prints) > 1 else ():
                    a.append(ids[i])
                    b.append(ids[j])
            return {"a": a, "b": b}

        return apply

    return map_rows(buckets.select("prints", "ids"), make, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document. Documents whose
    fingerprints differ in at most ``radius`` bits are linked; the component is
    the smallest ``doc_id`` that links lead to, the document's own included.

    Null, empty and blank texts share the fingerprint zero. Rows without a
    ``doc_id`` have a fingerprint but belong to no component unless a document
    with an id shares it. Repeated rows stay. Columns other than ``doc_id`` and
    ``text`` are ignored.
    """

    def make():
        def apply(batch):
            prints = np.array([fingerprint(t, shingle) for t in utf8(batch["text"])], np.uint64)
            return {"doc_id": batch["doc_id"], "print": prints.view(np.int64)}

        return apply

    prints = stored(map_rows(docs.select(F.col("doc_id").cast("long"), "text"), make, "doc_id long, print long"), "simhash")
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("id"), F.count("*").alias("n")), "simhash")
    found = components(linked_fingerprints(distinct.where("id IS NOT NULL").drop("n"), radius), "simhash")
    classes = distinct.join(found, F.col("id") == F.col("node"), "left").select("print", "n", F.coalesce("component", "id").alias("component_id"))
    return spread_join(prints, stored(classes, "simhash"), "print", "n").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` with all its columns, less the documents that are not the first
    of their component. Rows without a ``doc_id`` stay. Repeated rows count as
    one document and stay together."""
    others = near_duplicates(docs, shingle, radius).where("doc_id <> component_id").select(F.col("doc_id").alias("other_id"))
    return docs.join(others, docs["doc_id"] == F.col("other_id"), "left_anti")
