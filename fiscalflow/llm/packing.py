"""Packing of tokenized documents into training sequences of fixed length.

Documents are cut into pieces of at most one window. Which lengths go together
depends only on how many pieces there are of each length, so one small table,
with a row per length, decides the whole layout. Each window takes the longest
piece left and then the set of other lengths that fills it best (minimum bin
slack, by a subset-sum search over bitsets). The same filling is repeated for
as long as the counts last. The pieces themselves stay distributed: sorted by
length, each one finds its window from its position.
"""

from __future__ import annotations

from array import array
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalflow.llm.frames import map_rows, stored, utf8
from fiscalflow.llm.word_pieces import read_tokenizer, worker_cache


def _little_endian(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int = 2, window: int = 4096) -> DataFrame:
    """Every document's ids, closed by ``end_id``, cut into windows and a
    rest: ``doc_id, start, length, ids_crc32, doc_tokens``. The checksum over
    the little-endian 32-bit ids identifies a piece without carrying it."""
    shared = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def make():
        ids_of = worker_cache("ids", shared.value, _little_endian)
        end = _little_endian([end_id])

        def apply(batch):
            rows, start, length, crc, total = [array("q") for _ in range(5)]
            for row, text in enumerate(utf8(batch["text"])):
                ids = b"".join(map(ids_of.__getitem__, text.split())) + end
                n = len(ids) // 4
                for at in range(0, n, window):
                    part = ids[4 * at : 4 * (at + window)]
                    for column, x in zip((rows, start, length, crc, total), (row, at, len(part) // 4, crc32(part), n)):
                        column.append(x)
            return {
                "doc_id": batch["doc_id"].take(pa.array(np.array(rows, np.int64))),
                "start": np.array(start, np.int64), "length": np.array(length, np.int64),
                "ids_crc32": np.array(crc, np.int64), "doc_tokens": np.array(total, np.int64),
            }

        return apply

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(docs.select("doc_id", "text"), make, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long")


def best_filling(room: int, counts: dict[int, int]) -> dict[int, int]:
    """The multiset of lengths, none used more often than ``counts`` allows,
    whose sum comes closest to ``room`` without exceeding it. Bit i of
    ``reach`` says whether a sum of i is possible."""
    reach, mask, steps = 1, (1 << (room + 1)) - 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        copies, taken = min(counts[length], room // length), 1
        while copies > 0 and not reach >> room & 1:
            taken = min(taken, copies)
            steps.append((length, taken, reach))
            reach |= reach << length * taken & mask
            copies -= taken
            taken *= 2
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, {}
    for length, taken, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + taken
            total -= length * taken
    return chosen


def plan_windows(counts: dict[int, int], window: int) -> np.ndarray:
    """The layout for ``counts`` pieces per length, as rows ``(first, length,
    copies, sequence, offset)``: from position ``first`` on, in the order of
    falling length, ``copies`` pieces each go into ``sequence`` and those after
    it, beginning at ``offset``. Every filling uses up a length or nearly so,
    so the rows depend on the window and not on the amount of data."""
    left = dict(sorted(counts.items(), reverse=True))
    used, before = {}, 0
    for length, n in left.items():
        used[length], before = before, before + n
    runs, sequence = [], 0
    while left:
        longest = next(iter(left))
        others = left | {longest: left[longest] - 1}
        filling = best_filling(window - longest, {k: n for k, n in others.items() if n})
        filling[longest] = filling.get(longest, 0) + 1
        times, offset = min(left[k] // n for k, n in filling.items()), 0
        for length, copies in sorted(filling.items(), reverse=True):
            runs.append((used[length], length, copies, sequence, offset))
            offset += length * copies
            used[length] += copies * times
            left[length] -= copies * times
            if not left[length]:
                del left[length]
        sequence += times
    return np.array(sorted(runs), np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 2, window: int = 4096) -> DataFrame:
    """One row per piece: where it comes from (``doc_id, start, length,
    ids_crc32, doc_tokens``) and where it goes (``sequence_id, offset``).

    Every id of every document lies in exactly one piece, and the pieces of a
    sequence follow each other without a gap. A null or empty text gives one
    piece with the end id alone. Repeated rows are packed each. An empty table
    gives no rows. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    # Sorting reads its input twice, once to find the ranges of the partitions.
    pieces = stored(token_pieces(docs, tokenizer_path, end_id, window), "packing")
    # The id counts the sorted rows of each partition: its upper 31 bits are the partition, the others the row.
    ordered = stored(
        pieces.orderBy(F.desc("length"), "ids_crc32", "doc_id", "start").withColumn("row_id", F.monotonically_increasing_id()),
        "packing",
    )
    counts = {r["length"]: r["n"] for r in ordered.groupBy("length").agg(F.count("*").alias("n")).collect()}
    parts = ordered.groupBy(F.shiftright("row_id", 33).alias("part")).agg(F.count("*").alias("n")).orderBy("part").collect()
    part_ids = np.array([r["part"] for r in parts], np.int64)
    part_first = np.cumsum([0] + [r["n"] for r in parts])
    runs = plan_windows(counts, window)

    def make():
        def apply(batch):
            row_id = batch["row_id"].to_numpy()
            position = part_first[np.searchsorted(part_ids, row_id >> 33)] + (row_id & (1 << 33) - 1)
            run = runs[np.searchsorted(runs[:, 0], position, "right") - 1]
            nth = position - run[:, 0]
            return {c: batch[c] for c in columns} | {
                "sequence_id": run[:, 3] + nth // run[:, 2],
                "offset": run[:, 4] + nth % run[:, 2] * run[:, 1],
            }

        return apply

    columns = pieces.columns
    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(
        ordered, make,
        f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long",
    )
