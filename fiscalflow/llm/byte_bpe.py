"""Byte-level byte-pair encoding and decoding by merge ranks.

Merges are queued by rank. A two-level bitmap tells which ranks have waiting
pairs, its lowest set bit is the next merge, and each rank holds the positions
of its pairs in a linked list of symbols. Finding the next merge takes a fixed
number of steps, so an unbroken run of a million characters is encoded in
about proportional time. Pairs that an earlier merge has changed are skipped
when their turn comes.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import chain
from operator import add
from pathlib import Path

import regex
from pyspark.sql import DataFrame

from fiscalflow.llm.frames import grouped, map_rows, utf8

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS = 400_000
#: Ranks per leaf of the bitmap, as a power of two.
LEAF = 8
LEAF_MASK = (1 << LEAF) - 1
BYTES = [bytes([x]) for x in range(256)]
#: A byte that UTF-8 never uses, so no token joins it to another.
SEPARATOR = b"\xff"


def read_ranks(path: str) -> bytes:
    return Path(path).read_bytes()


class ByteBpe:
    """Encoder and decoder for a file of base64 tokens and their ranks."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN, cached: int = CACHED_WORDS):
        self.ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, rank_file.splitlines())}
        self.tokens = {r: t for t, r in self.ranks.items()}
        self.names = {r: str(r) for r in self.tokens}
        self.pattern = regex.compile(pattern)
        self.cached = cached
        self.words: dict[str, tuple[int, ...]] = {}
        self.chunks = _Chunks(self)

    def merge(self, words: list[bytes]) -> list[tuple[int, ...]]:
        """Ids of matches of the split pattern. All words share one queue: no
        pair spans two of them, so each is merged as if it were alone."""
        ranks, n = self.ranks, sum(map(len, words)) + len(words)
        symbol = [BYTES[x] for x in SEPARATOR.join(words) + SEPARATOR]
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        pair = [*map(ranks.get, map(add, symbol, symbol[1:])), None]
        top, leaves, waiting = 0, {}, {}
        for i, rank in enumerate(pair):
            if rank in waiting:
                waiting[rank].append(i)
            elif rank is not None:
                waiting[rank] = [i]
                leaves[rank >> LEAF] = leaves.get(rank >> LEAF, 0) | 1 << (rank & LEAF_MASK)
                top |= 1 << (rank >> LEAF)
        while top:
            leaf = (top & -top).bit_length() - 1
            bits = leaves[leaf]
            rank = leaf << LEAF | (bits & -bits).bit_length() - 1
            places, lowest = waiting[rank], rank
            while places and lowest == rank:
                i = heappop(places)
                if pair[i] != rank:
                    continue
                j = after[i]
                k = after[i] = after[j]
                before[k] = i
                merged = symbol[i] = symbol[i] + symbol[j]
                symbol[j] = pair[j] = None
                left = before[i]
                pair[i] = new = ranks.get(merged + symbol[k])
                place = i
                while True:  # the pair to the right, then the one to the left
                    if new is not None:
                        if new in waiting:
                            heappush(waiting[new], place)
                        else:
                            waiting[new] = [place]
                            leaves[new >> LEAF] = leaves.get(new >> LEAF, 0) | 1 << (new & LEAF_MASK)
                            top |= 1 << (new >> LEAF)
                            if new < lowest:
                                lowest = new
                    if place == left or left < 0:
                        break
                    place = left
                    pair[left] = new = ranks.get(symbol[left] + merged)
            if not places:
                del waiting[rank]
                leaves[leaf] ^= 1 << (rank & LEAF_MASK)
                if not leaves[leaf]:
                    top ^= 1 << leaf
        ids, end = [ranks[s] for s in symbol if s], ranks[SEPARATOR]
        found, at = [], 0
        for _ in words:
            stop = ids.index(end, at)
            found.append(tuple(ids[at:stop]))
            at = stop + 1
        return found

    def word_ids(self, word: str) -> tuple[int, ...]:
        ids = self.words.get(word)
        if ids is None:
            whole = word.encode("utf-8")
            ids = (self.ranks[whole],) if whole in self.ranks else self.merge([whole])[0]
            if len(self.words) >= self.cached:
                self.words.clear()
            if len(word) <= 64:
                self.words[word] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        """Ids of a text. No match of the pattern goes on from other
        characters into white space, so a text may be cut before any run of
        white space and each part be looked up alone."""
        first, *rest = text.split(" ")
        if rest and _DOUBLE_SPACE.search(text):
            return [i for part in _PARTS.findall(text) for word in self.pattern.findall(part) for i in self.word_ids(word)]
        ids = [i for word in self.pattern.findall(first) for i in self.word_ids(word)]
        ids.extend(chain.from_iterable(map(self.chunks.__getitem__, rest)))
        return ids

    def learn(self, texts: list[str]) -> None:
        """Merge all words of ``texts`` that are not cached, together."""
        parts = {p for t in texts for p in t.split(" ") if p not in self.chunks and len(p) <= 64}
        if len(self.chunks) + len(parts) > self.cached:
            self.chunks.clear()
        if len(self.words) + len(parts) > self.cached:
            self.words.clear()
        split = {p: self.pattern.findall(" " + p) for p in parts}
        new = list({w for words in split.values() for w in words if w not in self.words})
        whole = [w.encode("utf-8") for w in new]
        merged = iter(self.merge([w for w in whole if w not in self.ranks]))
        self.words.update((w, (self.ranks[b],) if b in self.ranks else next(merged)) for w, b in zip(new, whole))
        self.chunks.update((p, tuple(chain.from_iterable(map(self.words.__getitem__, words)))) for p, words in split.items())

    def encode_all(self, texts: Iterable[str]) -> Iterator[list[int]]:
        """Ids of every text, in order."""
        for group in grouped(texts):
            self.learn(group)
            yield from map(self.encode, group)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


_PARTS = regex.compile(r"\s*\S+|\s+")
#: White space before a space, or a space at the end: a cut at that space would split a run of white space.
_DOUBLE_SPACE = regex.compile(r"\s ")


class _Chunks(dict):
    """Ids of a space and what follows it up to the next space."""

    def __init__(self, coder: ByteBpe):
        super().__init__()
        self.coder = coder

    def __missing__(self, rest: str) -> tuple[int, ...]:
        coder = self.coder
        ids = tuple(i for word in coder.pattern.findall(" " + rest) for i in coder.word_ids(word))
        if len(self) >= coder.cached:
            self.clear()
        if len(rest) <= 64:
            self[rest] = ids
        return ids


_coders: dict[int, ByteBpe] = {}


def worker_coder(rank_file: bytes) -> ByteBpe:
    """The coder of this Python worker, kept with its caches across tasks."""
    key = hash(rank_file)
    if key not in _coders:
        _coders.clear()
        _coders[key] = ByteBpe(rank_file)
    return _coders[key]


def encode_documents(docs: DataFrame, rank_path: str) -> DataFrame:
    """``doc_id, ids``: the token ids of every whole text. A null or empty
    text has none. Other columns are ignored; repeated rows stay."""
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_path))

    def make():
        coder = worker_coder(shared.value)
        return lambda batch: {"doc_id": batch["doc_id"], "ids": list(coder.encode_all(t.decode("utf-8", "replace") for t in utf8(batch["text"])))}

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(docs.select("doc_id", "text"), make, f"doc_id {kind}, ids array<int>")


def decode_documents(encoded: DataFrame, rank_path: str) -> DataFrame:
    """``doc_id, text`` as bytes from ``doc_id, ids``; null ids decode to
    nothing."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_ranks(rank_path))

    def make():
        coder = worker_coder(shared.value)
        return lambda batch: {"doc_id": batch["doc_id"], "text": [coder.decode(x or []) for x in batch["ids"].to_pylist()]}

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return map_rows(encoded.select("doc_id", "ids"), make, f"doc_id {kind}, text binary")


def round_trip_digests(docs: DataFrame, rank_path: str) -> DataFrame:
    """Encode every whole text, decode the ids again and return digests of
    both, to verify an encoded corpus without storing it: ``doc_id, n_tokens,
    ids_sha256`` (decimal ids joined by commas) and ``decoded_sha256``. A null
    or empty text has no tokens and the digest of nothing."""
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_path))

    def make():
        coder = worker_coder(shared.value)

        def apply(batch):
            counts, ids_digest, text_digest = [], [], []
            for ids in coder.encode_all(t.decode("utf-8", "replace") for t in utf8(batch["text"])):
                counts.append(len(ids))
                ids_digest.append(hashlib.sha256(",".join(map(coder.names.__getitem__, ids)).encode()).hexdigest())
                text_digest.append(hashlib.sha256(coder.decode(ids)).hexdigest())
            return {"doc_id": batch["doc_id"], "n_tokens": counts, "ids_sha256": ids_digest, "decoded_sha256": text_digest}

        return apply

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(docs.select("doc_id", "text"), make, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
