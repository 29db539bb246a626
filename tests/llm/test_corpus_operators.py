"""Operators that compare rows with each other, against plain versions. All
texts are made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fiscalflow.llm import components, line_dedup, repeated_text, simhash, threshold_search, toxic_passages


def words(rnd: random.Random, n: int) -> str:
    return " ".join("".join(rnd.choice("abcdefghij é") for _ in range(rnd.randint(2, 8))) for _ in range(n))


def roots(n: int, links) -> list[int]:
    root = list(range(n))

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return [top(i) for i in range(n)]


def test_components(spark):
    rnd = random.Random(1)
    links = [(rnd.randrange(300), rnd.randrange(300)) for _ in range(180)] + [(i, i + 1) for i in range(300, 340)]
    got = components.components(spark.createDataFrame([*links, (5, None), (7, 7)], "a long, b long")).collect()
    want = roots(341, links)
    assert {r["node"]: r["component"] for r in got} == {x: want[x] for a, b in links if a != b for x in (a, b)}
    assert components.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_links_connect_what_all_pairs_connect():
    rnd = random.Random(3)
    for n in (2, 9, 300):
        base = [rnd.getrandbits(64) for _ in range(max(1, n // 10))]
        prints = list({rnd.choice(base) ^ sum({1 << rnd.randrange(64) for _ in range(rnd.randint(0, 4))}) for _ in range(n)})
        pairs = [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
        assert roots(len(prints), simhash.near_links(prints, 4)) == roots(len(prints), pairs)


def test_near_duplicate_documents(spark):
    rnd = random.Random(4)
    texts = [None, "", " \n", "one", "ONE", "a b c d"]
    for _ in range(15):
        base = words(rnd, 150).split()
        texts += [" ".join(base), " ".join([*base[:-1], "x"]), " ".join(["y", *base])]
    df = spark.createDataFrame([*enumerate(texts), (None, "one")], "doc_id long, text string")
    got = {r["doc_id"]: r for r in simhash.near_duplicates(df).collect() if r["doc_id"] is not None}
    prints = [simhash.fingerprint((t or "").encode()) for t in texts]
    assert [got[i]["fingerprint"] for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    pairs = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    assert [got[i]["component_id"] for i in range(len(texts))] == roots(len(texts), pairs)
    kept = [r["doc_id"] for r in simhash.without_near_duplicates(df).collect()]
    assert sorted(k for k in kept if k is not None) == sorted(set(roots(len(texts), pairs))) and None in kept


def test_repeated_text_against_all_windows(spark):
    rnd, size = random.Random(5), repeated_text.WINDOW
    base = [words(rnd, rnd.randint(20, 120)) for _ in range(12)]
    texts = []
    for _ in range(120):
        parts = []
        for _ in range(rnd.randint(0, 4)):
            b = rnd.choice(base)
            a = rnd.randint(0, max(0, len(b) - 180))
            parts += [b[a : a + rnd.choice([150, 195, 199, 200, 201, 230, 400])], words(rnd, rnd.randint(0, 30))]
        texts.append("".join(parts))
    texts += ["a" * 500, "ab" * 300, "a" * 199, "x" * 200, "", None]
    data = [(t or "").encode() for t in texts]
    windows = Counter(t[i : i + size] for t in data for i in range(len(t) - size + 1))
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, spans int").repartition(3)
    got = {r["doc_id"]: r for r in repeated_text.repeated_passages(df).collect()}
    for i, t in enumerate(data):
        gone = np.zeros(len(t), bool)
        for at in range(len(t) - size + 1):
            if windows[t[at : at + size]] > 1:
                gone[at : at + size] = True
        assert bytes(got[i]["kept"]) == bytes(x for x, g in zip(t, gone) if not g), i
        assert len(got[i]["removed"]) == np.count_nonzero(np.diff(gone.astype(int), prepend=0) == 1)
    left = repeated_text.without_repeated_text(df)
    assert left.columns == df.columns and left.where("text IS NULL").count() == 1


def test_lines_alike_keep_the_first(spark):
    rnd = random.Random(6)
    lines = [words(rnd, 40) for _ in range(60)]
    near = [line[:100] + "#" + line[101:] for line in lines]
    docs = [(i, "\n".join([lines[i], "", lines[(i + 1) % 60]]), 0) for i in range(60)] + [(100 + i, near[i], 0) for i in range(60)]
    df = spark.createDataFrame([*docs, (200, None, 0), (None, lines[0], 0)], "doc_id long, text string, gone int")
    got = {r["doc_id"]: r["text"] for r in line_dedup.without_repeated_lines(df).collect()}
    assert len(got) == 122 and got[200] is None and got[None] == lines[0]
    assert got[0] == docs[0][1] and got[1] == "\n" + lines[2] and got[59] == ""
    # Banding finds nearly all lines that are alike.
    assert sum(got[100 + i] == "" for i in range(60)) >= 58


def test_near_copies_among_lines_of_one_template(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "BUCKET", 40, raising=False)
    rnd = random.Random(8)
    frame = words(rnd, 60)[:200]
    lines = [frame[:100] + words(rnd, 12)[:26] + frame[100:] for _ in range(400)]
    near = []
    for line in lines:
        near.append(list(line))
        for part in (10, 50, 140):
            near[-1][part + rnd.randrange(30)] = rnd.choice("0123456789")
    df = spark.createDataFrame(list(enumerate(lines + ["".join(x) for x in near])), "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in line_dedup.without_repeated_lines(df).collect()}
    assert all(got[i] == lines[i] for i in range(400))
    assert sum(got[400 + i] == "" for i in range(400)) >= 390


def test_alike_links_connect_what_all_pairs_connect():
    rnd = random.Random(9)
    for n in (2, 3, 60):
        lines = [words(rnd, 12) for _ in range(n)]
        for i in range(1, n):
            if rnd.random() < 0.7:
                near = list(lines[rnd.randrange(i)])
                for _ in range(rnd.randint(1, 2)):
                    near[rnd.randrange(len(near))] = "#"
                lines[i] = "".join(near)
        sets = [line_dedup.shingles(x) for x in lines]
        for parts in ([0] * n, [i % 2 for i in range(n)]):
            pairs = [
                (i, j) for i in range(n) for j in range(i)
                if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) and (parts[i] != parts[j] or not any(parts))
            ]
            assert roots(n, line_dedup.alike_links(lines, parts)) == roots(n, pairs)


@pytest.mark.parametrize("n", [3, 300])
def test_top_matches_are_exact(spark, n):
    rng = np.random.default_rng(n)
    data = np.round(rng.normal(size=(n, 6)), 1)
    data[n // 2 :: 3] = data[0]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)] + [(1000, None), (1001, [1.0, None]), (1020, [float("nan")] * 6)]
    vectors = threshold_search.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    got = threshold_search.top_matches(vectors, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()
    whole = np.floor(data.astype(np.float32).astype(float) * 64)
    want = []
    for q in range(0, n, 20):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(n), -scores)) if i != q][:20]
        want += [(q, rank + 1, i, int(scores[i])) for rank, i in enumerate(order)]
    assert [tuple(r) for r in got] == want


def test_segments_are_maximal():
    assert toxic_passages.segments([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5]) == [(0, 1, 4), (2, 3, 3), (4, 11, 7)]
    assert toxic_passages.segments([-1, -2]) == [] and toxic_passages.segments([]) == []


def test_toxicity_on_held_out_texts(spark):
    rnd = random.Random(8)
    rows = []
    for i in range(800):
        text = words(rnd, 60).split()
        toxic = i % 4 == 0
        for _ in range(4 * toxic):
            text.insert(rnd.randrange(60), rnd.choice(["fool", "rotten", "vermin"]))
        rows.append((i, " ".join(text), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxic_passages.fit_toxicity(table.drop("toxic"), table.drop("text"))
    scored = toxic_passages.score_toxicity(table, model).join(table, "doc_id").where(toxic_passages.held_out(F.col("doc_id")))
    right = scored.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("double"))).first()[0]
    assert right > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (None, "rotten vermin " * 5)], "doc_id long, text string")
    assert [r["predicted"] for r in toxic_passages.score_toxicity(odd, model).collect()] == [0, 0, 1]
    assert toxic_passages.without_toxic_documents(odd, model).count() == 2
    none = toxic_passages.fit_toxicity(table.drop("toxic"), table.drop("text").where("toxic = 0"))
    assert toxic_passages.score_toxicity(table, none).where("predicted = 1").count() == 0
