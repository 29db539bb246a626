"""Token ids of white-space-separated words, with a cache in every worker.

Made for tokenizers that drop white space and never let a token span it. The
text between two runs of ASCII white space then has the same tokens wherever
it stands, so a text's tokens are those of its words, one after another, and
a word that was seen before costs one dictionary lookup.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from pathlib import Path

from tokenizers import Tokenizer

#: Letters, and perhaps marks other than apostrophes behind them.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)").fullmatch
#: Byte-level tokenizers write bytes as printable characters: these as themselves, the others as those from 256 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
SPELLING = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}

CACHED_WORDS = 600_000
#: Runs of letters or marks whose ids are kept: a few dozen megabytes in each worker.
CACHED_PIECES = 100_000


def read_tokenizer(path: str) -> str:
    """The tokenizer's JSON, read where the job is started and sent along
    with the tasks, so executors need no copy of the file."""
    return Path(path).read_text(encoding="utf-8")


class WordEncoder:
    """The ids of single words. Most words are letters and perhaps marks;
    where the tokenizer lower-cases letters and takes runs of either as one piece, its model
    is asked for them directly, which saves most of the time. Whether it does so
    is tried out on a few words."""

    def __init__(self, tokenizer_json: str, limit: int = CACHED_PIECES):
        self.tokenizer, self.limit, self.pieces = Tokenizer.from_str(tokenizer_json), limit, {}
        tried = ["a", "The", "Straßenbahn", "ÉTÉ", "naïve;", "end.", "Ýþÿ!", "unlikelihood,", "so...", "x{*}"]
        self.direct = all(self.plain(*PLAIN(w).groups()) == self.whole(w) for w in tried)

    def whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def plain(self, letters: str, marks: str) -> list[int]:
        ids = self.piece(letters.lower())
        return ids + self.piece(marks) if marks else ids

    def piece(self, text: str) -> list[int]:
        ids = self.pieces.get(text)
        if ids is None:
            if len(self.pieces) >= self.limit:
                self.pieces.clear()
            spelt = text.encode().decode("latin-1").translate(SPELLING)
            ids = self.pieces[text] = [t.id for t in self.tokenizer.model.tokenize(spelt)]
        return ids

    def ids(self, word: bytes) -> list[int]:
        text = word.decode("utf-8", "replace")
        found = PLAIN(text) if self.direct and len(word) <= 64 else None
        return self.plain(*found.groups()) if found else self.whole(text)


def frequent_lengths(tokenizer_json: str, words: list[str]) -> dict[bytes, int]:
    """Token counts of ``words``."""
    encoder = WordEncoder(tokenizer_json)
    return {w.encode(): len(encoder.ids(w.encode())) for w in words}


class WordCache(dict):
    """What ``value`` makes of the token ids of each word. Words in ``fixed``
    stay; the others are looked up in the tokenizer once and dropped together
    when ``limit`` of them have gathered, which bounds a worker's memory."""

    def __init__(self, tokenizer_json: str, value: Callable, fixed: dict | None = None, limit: int = CACHED_WORDS):
        super().__init__(fixed or {})
        self.encoder, self.value, self.fixed, self.limit = WordEncoder(tokenizer_json), value, fixed or {}, limit

    def __missing__(self, word: bytes):
        found = self.value(self.encoder.ids(word))
        if len(self) >= self.limit + len(self.fixed):
            self.clear()
            self.update(self.fixed)
        if len(word) <= 64:
            self[word] = found
        return found


_caches: dict = {}


def worker_cache(kind: str, tokenizer_json: str, value: Callable, fixed: dict | None = None) -> WordCache:
    """The cache of this Python worker, which serves many tasks in turn."""
    key = (kind, hash(tokenizer_json))
    if key not in _caches:
        _caches.clear()
        _caches[key] = WordCache(tokenizer_json, value, fixed)
    return _caches[key]
