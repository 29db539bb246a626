"""Near-duplicate documents by an exact join on the Jaccard similarity of their
word shingles.

One minus the similarity is a metric on sets, and documents are dealt to the
regions around pivots. Pivots that are whole documents do not help at first, as
nearly all documents share nothing with them and are all equally far away. So the
first pivots are small sets: the range of shingle hashes is cut into classes, and
the pivots of a class are the parts that documents have in it. The nearest of them
to a document is its own part. Two documents within the radius differ in few
shingles, and there are two classes more than that, so they lie in the same region
in two classes at least. The number of classes depends on the size of a document.
By the triangle inequality, with the empty set as the third corner, sizes within
the radius differ little: a document close below a change of that number is
copied to both sides.

Documents of one region are joined in a task, where the regions are divided again
around pivots that are documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from fiscalflow.llm.components import components
from fiscalflow.llm.frames import map_rows, stored, utf8

#: A step of sizes ends where they have grown by this factor.
STEP = 1.25
#: Shingles of the documents that a task compares at a time.
GROUP = 2_000_000
#: Documents in a region that are compared without dividing it, and pivots that divide a larger one.
FEW, PIVOTS = 64, 8


def shingle_set(text: bytes, width: int = 3) -> np.ndarray:
    """The sorted hashes of the distinct word shingles of a text. Letters A-Z
    count as lower case; a text of fewer words is one shingle."""
    words = text.lower().split()
    line = b" ".join(words)
    if len(words) <= width:
        return np.array([xxh3_64_intdigest(line)] if words else [], np.uint64)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-width] + 1).tolist()]
    return np.unique(np.array([xxh3_64_intdigest(line[a:b]) for a, b in zip(starts, ends[width - 1 :].tolist())], np.uint64))


@lru_cache(maxsize=None)
def size_step(size: int, percent: int) -> tuple[int, int]:
    """Where the step of a size ends, and its number of classes: two more than
    the shingles in which two sets of the step can differ at ``percent``."""
    end = 2
    while end <= size:
        end = max(end + 1, int(end * STEP))
    differ = 2 * (end - 1) * (100 - percent) // (100 + percent)
    return end, differ + 2 if differ else 1


@lru_cache(maxsize=256)
def class_edges(classes: int) -> np.ndarray:
    return np.array([(i << 64) // classes for i in range(1, classes)], np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def regions(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The keys of the regions that a set belongs to. Empty parts say little, so
    two of them together are one key; any two sets within the radius share a key."""
    if not len(shingles):
        return np.zeros(0, np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mixed(shingles))])
    steps = [size_step(len(shingles), percent)]
    while len(shingles) * 100 >= steps[-1][0] * percent:
        steps.append(size_step(steps[-1][0], percent))
    keys = []
    for end, classes in steps:
        edges = np.concatenate([[0], np.searchsorted(shingles, class_edges(classes)), [len(shingles)]])
        full = np.diff(edges) > 0
        number = np.arange(classes, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(end)
        keys.append(_mixed(np.diff(sums[edges]) ^ _mixed(number))[full])
        keys.append(np.array([hash((end, *pair)) & (1 << 64) - 1 for pair in combinations(np.flatnonzero(~full).tolist(), 2)], np.uint64))
    return np.concatenate(keys)


class Region:
    """Sets in the order of their sizes, with shingles numbered from 0."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        self.ends = np.cumsum(self.sizes)
        distinct, self.codes = np.unique(np.concatenate(sets), return_inverse=True)
        self.held = np.zeros(len(distinct), np.int32)

    def shared(self, one: int, first: int, last: int) -> np.ndarray:
        """How many shingles of set ``one`` the sets from ``first`` to ``last`` have."""
        begins = self.ends - self.sizes
        mine = self.codes[begins[one] : self.ends[one]]
        self.held[mine] = 1
        found = np.add.reduceat(self.held[self.codes[begins[first] : self.ends[last - 1]]], begins[first:last] - begins[first])
        self.held[mine] = 0
        return found

    def distances(self, one: int) -> np.ndarray:
        both = self.shared(one, 0, len(self.sizes))
        return 1 - both / (self.sizes + self.sizes[one] - both)


def near_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links ``(i, j)`` that connect sets just as all pairs with a similarity of
    ``percent`` or more would, but with fewer links. No set may be empty.

    Sets go to the region of the nearest pivot, and to every other region whose
    pivot is at most twice the radius farther away: a set within the radius may
    live there. Regions are joined in the same way until they are small or no
    pivots tell their sets apart."""
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    region = Region([sets[i] for i in order])
    n, sizes = len(sets), region.sizes
    if n > FEW:
        far = [region.distances(0)]
        while len(far) < PIVOTS:
            far.append(region.distances(int(np.argmax(np.min(far, axis=0)))))
        reach = np.min(far, axis=0) + 2 * (100 - percent) / 100 + 1e-9
        cells = [np.flatnonzero(d <= reach) for d in far]
        if sum(len(c) ** 2 for c in cells) < n * n / 2:
            links = set()
            for cell in cells:
                members = [order[i] for i in cell]
                links |= {(members[i], members[j]) for i, j in near_sets([sets[m] for m in members], percent)}
            return sorted(links)
    group, links = np.arange(n), []
    last = np.searchsorted(sizes, sizes * 100 // percent, "right")
    for i in range(n - 1):
        first, end = i + 1, last[i]
        if first >= end or (group[first:end] == group[i]).all():
            continue
        both = region.shared(i, first, end)
        near = 100 * both >= percent * (sizes[i] + sizes[first:end] - both)
        for j in (np.flatnonzero(near & (group[first:end] != group[i])) + first).tolist():
            if group[j] != group[i]:
                links.append((order[i], order[j]))
                group[group == group[j]] = group[i]
    return links


def document_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id, n_shingles, digest, regions`` of every document."""

    def make():
        def apply(batch):
            sets = [shingle_set(t, width) for t in utf8(batch["text"])]
            return {
                "doc_id": batch["doc_id"], "n_shingles": [len(s) for s in sets], "digest": [xxh3_128_digest(s.tobytes()) for s in sets],
                "regions": [regions(s, percent).view(np.int64) for s in sets],
            }

        return apply

    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"), make, "doc_id long, n_shingles long, digest binary, regions array<long>")


def meeting_sets(sets: DataFrame) -> DataFrame:
    """``id, region, i, j``: the sets to be compared, by the groups in which they
    meet. ``sets`` has one row ``id, n_shingles, regions`` per distinct set.

    Regions that have sets in common are taken together where all of them fit
    into one task, so that each set is sent there once. Where they do not fit,
    they stay apart, and a region that is itself too large is dealt into parts,
    every two of which meet."""
    keyed = sets.select("id", "n_shingles", F.explode("regions").alias("region"))
    shared = keyed.groupBy("region").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    met = stored(keyed.join(shared.drop("last"), "region"), "regions")
    together = stored(components(met.select(F.col("id").alias("a"), F.col("first").alias("b")), "regions"), "regions")
    met = met.join(together.withColumnRenamed("node", "id"), "id")
    size = met.select("id", "n_shingles", "component").distinct().groupBy("component").agg(F.sum("n_shingles").alias("size"))
    met = stored(met.join(size, "component"), "regions")
    small = met.where(F.col("size") <= GROUP).select("id", F.col("component").alias("region"), F.lit(0).alias("i"), F.lit(0).alias("j")).distinct()
    large = met.where(F.col("size") > GROUP).select("id", "n_shingles", "region")
    parts = large.groupBy("region").agg(F.ceil(F.sum("n_shingles") / GROUP).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    dealt = large.join(parts, "region").select("id", "region", own.alias("own"), F.explode(F.expr("sequence(0, parts - 1)")).alias("other"))
    return small.unionByName(dealt.select("id", "region", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))


def set_links(docs: DataFrame, met: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``a, b`` between the ids of ``met``, each the ``doc_id`` of a
    document with that set."""

    def make():
        return lambda batch: {"id": batch["doc_id"], "shingles": [shingle_set(t, width).tobytes() for t in utf8(batch["text"])]}

    wanted = docs.select(F.col("doc_id").cast("long"), "text").join(met.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    sets = stored(map_rows(wanted, make, "id long, shingles binary").dropDuplicates(["id"]), "regions")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, members in groupby(rows, itemgetter(0, 1, 2)):
            *_, ids, shingles = zip(*members)
            links = near_sets([np.frombuffer(s, np.uint64) for s in shingles], percent)
            yield pa.RecordBatch.from_pydict({"a": pa.array([ids[i] for i, _ in links], pa.int64()), "b": pa.array([ids[j] for _, j in links], pa.int64())})

    group = ["region", "i", "j"]
    joined = met.join(sets, "id").select(*group, "id", "shingles")
    return joined.repartition(*group).sortWithinPartitions(*group).mapInArrow(linked, "a long, b long")


def similar_documents(docs: DataFrame, width: int = 3, percent: int = 90) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document. Documents are
    linked if the distinct ``width``-word shingles that both have are at least
    ``percent`` percent of those that either has; the component is the smallest
    ``doc_id`` that links lead to, the document's own included. No link is missed.

    Words are separated by ASCII white space, and letters A-Z count as lower
    case. A text of fewer words is one shingle. Texts without words, null ones
    included, have none and are linked to nothing. Rows without a ``doc_id`` link
    no others; their component is that of documents with the same shingles, or
    null. Repeated rows stay. Other columns are ignored.
    """
    found = stored(document_sets(docs, width, percent), "shingles")
    filled = found.where("n_shingles > 0")
    one = F.min(F.struct("doc_id", "n_shingles", "regions")).alias("one")
    sets = filled.where("doc_id IS NOT NULL").groupBy("digest").agg(one).select("digest", F.col("one.doc_id").alias("id"), "one.n_shingles", "one.regions")
    sets = stored(sets, "shingles")
    links = set_links(docs, stored(meeting_sets(sets), "regions"), width, percent)
    linked = components(links, "shingles").withColumnRenamed("node", "id")
    # Both sides of the last join are plain tables, which lets Spark split the partition of a set that very many documents have.
    classes = stored(sets.join(linked, "id", "left").select("digest", F.coalesce("component", "id").alias("component_id")), "shingles")
    return filled.join(classes, "digest", "left").select("doc_id", "n_shingles", "component_id").unionByName(
        found.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    )
