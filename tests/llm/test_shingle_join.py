"""The exact join on shingle similarity against all pairs. All texts are made up."""

import random

import numpy as np
import pytest

from fiscalflow.llm import shingle_join
from test_corpus_operators import roots


def plain_set(text):
    found = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return {tuple(found[i : i + 3]) for i in range(max(len(found) - 2, 1))} if found else set()


def near_copies(rnd, n, size):
    base = [f"w{rnd.randrange(5000)}" for _ in range(size)]
    for _ in range(n):
        copy = list(base)
        for _ in range(rnd.randint(0, max(size // 15, 1))):
            copy[rnd.randrange(size)] = f"x{rnd.randrange(9)}"
        yield " ".join(copy[: size - rnd.randint(0, size // 20)])


@pytest.mark.parametrize("percent, group", [(90, 2_000_000), (90, 3000), (80, 3000)])
def test_similar_documents_against_all_pairs(spark, monkeypatch, percent, group):
    monkeypatch.setattr(shingle_join, "GROUP", group)
    rnd = random.Random(percent)
    texts = [None, "", " \n", "one", "ONE", "one two", "One  Two", "a b c", "a b c a b c", "A\tb\x0bc"]
    for size in (12, 20, 21, 22, 40, 100, 400):
        for _ in range(3):
            texts += near_copies(rnd, 12, size)
    texts += near_copies(rnd, 150, 60)
    texts += [" ".join(f"u{rnd.randrange(10**6)}" for _ in range(rnd.randint(3, 50))) for _ in range(60)]
    rnd.shuffle(texts)
    sets = [plain_set(t) for t in texts]
    pairs = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    want = roots(len(texts), pairs)
    assert len(set(want)) < len(texts) - 60
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(0, texts[0], 1), (None, texts[1], 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, region int").repartition(3)
    got = shingle_join.similar_documents(df, percent=percent).collect()
    assert len(got) == len(rows)
    for r in got:
        if r["doc_id"] is not None:
            assert (r["n_shingles"], r["component_id"]) == (len(sets[r["doc_id"]]), want[r["doc_id"]])


def test_regions_around_documents_lose_no_link():
    rnd = random.Random(5)
    texts = [t for k in range(12) for t in near_copies(rnd, 30, 50 + k)]
    sets = [shingle_join.shingle_set(t.encode()) for t in texts]
    pairs = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if 100 * len(np.intersect1d(a, b)) >= 90 * len(np.union1d(a, b))]
    assert roots(len(sets), shingle_join.near_sets(sets, 90)) == roots(len(sets), pairs)


def test_no_documents(spark):
    assert shingle_join.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
