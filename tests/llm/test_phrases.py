"""Collocations against a plain count of all phrases. All texts are made up."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fiscalflow.llm import phrases
from fiscalflow.llm.frames import map_rows


def plain_collocations(rows, support, top):
    counts, words = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for n in range(1, 5):
                for i in range(len(found) - n + 1):
                    counts.setdefault(lang, Counter())[tuple(found[i : i + n])] += 1
    result = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        kept = []
        for p, a in frequent.items():
            cuts = [(2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p))]
            inside = any(
                len(q) > len(p) and 100 * b >= 80 * a and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1)) for q, b in frequent.items()
            )
            if not inside:
                score, _, left, right = min(cuts)
                kept.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(kept)[:top], 1):
            result.append((lang, rank, p.decode(), -a, left, right, words[lang], -score))
    return sorted(result)


@pytest.mark.parametrize("shard, support, top", [(4_000_000, 5, 2000), (400, 5, 2000), (60, 30, 7)])
def test_collocations_against_all_phrases(spark, shard, support, top):
    rnd = random.Random(shard)
    vocabulary = ["The", "the", "of", "é", "É", "straightforwardly", "new", "york", "a\x00", "city", "zz", "extraordinarily-long-word", "x"]
    rows = [(None, None), ("en", ""), ("en", " \t"), ("", "of the"), ("xx", "...")]
    for _ in range(300):
        text = "".join(rnd.choice(vocabulary) + rnd.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r"]) for _ in range(rnd.randint(1, 40)))
        rows.append((rnd.choice(["en", "en", "en", "de", None, "und"]), text + "new  york\tcity " * rnd.randint(0, 2)))
    df = spark.createDataFrame([(i, *r, 1) for i, r in enumerate(rows)], "doc_id long, lang string, text string, n int").repartition(3)
    got = sorted(tuple(r) for r in phrases.collocations(df, support=support, top=top, shard_bytes=shard).collect())
    assert got == plain_collocations(rows, support, top)


def test_no_texts_no_collocations(spark):
    df = spark.createDataFrame([], "lang string, text string")
    assert phrases.collocations(df).count() == 0


def test_scores_beyond_64_bits(spark, monkeypatch):
    many = 50_000_000_000_000
    counts = spark.createDataFrame(
        [("en", 0, "", 9 * many), ("en", 1, "a", 2 * many), ("en", 1, "b", many), ("en", 2, "a b", many)], "lang string, words int, phrase string, n long"
    )
    monkeypatch.setattr(phrases, "frequent_phrases", lambda *_: counts)
    assert [tuple(r) for r in phrases.collocations(None).collect()] == [("en", 1, "a b", many, 2 * many, many, 9 * many, 666666)]


def test_many_phrases_are_handed_on_in_parts(spark, monkeypatch):
    """What a task holds at once does not grow with the phrases of its texts."""
    handed = []

    def watched(df, make, schema):
        if "lang" in schema:
            batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 50, "text": [" ".join(f"w{i}x{j}" for j in range(100)) for i in range(50)]})
            handed.extend(len(part["n"]) for part in make()(batch))
        return map_rows(df, make, schema)

    monkeypatch.setattr(phrases, "map_rows", watched)
    monkeypatch.setattr(phrases, "ROWS", 1000)
    everything = np.full(1 << phrases.BITS - 6, 2**64 - 1, np.uint64)
    phrases.counted(spark.createDataFrame([], "lang string, text string"), everything, 4_000_000)
    assert max(handed) == 1000 and sum(handed[1:]) == 50 * (100 + 99 + 98 + 97)
