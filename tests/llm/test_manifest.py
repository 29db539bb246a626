"""Manifest and proofs against trees built in plain Python. All rows are made up."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from fiscalflow.llm import manifest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The top of a tree, and for every leaf its siblings from left to right, level by level."""
    proofs, above = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, at in enumerate(above):
            first = at // 16 * 16
            proofs[leaf] += [x for i, x in enumerate(nodes[first : first + 16], first) if i != at]
        nodes = [digest(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
        above = [at // 16 for at in above]
    return nodes[0], proofs


@pytest.mark.parametrize("levels", [1, 3])
def test_proofs_against_plain_trees(spark, levels):
    rnd = random.Random(levels)
    sizes = {None: 3, "": 1, "b": 16, "a": 17, "Z": 256, "é": 257, "big": 4700} | {f"s{i}": rnd.randint(1, 3) for i in range(20)}
    rows = [(s, f"text {rnd.random()}") for s, n in sizes.items() for _ in range(n)]
    rnd.shuffle(rows)
    rows = [(i, s, t) for i, (s, t) in enumerate(rows)]
    value = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"
    want, tops = {}, []
    for source in sorted(sizes, key=lambda s: (s is not None, (s or "").encode())):
        members = [r for r in rows if r[1] == source]
        leaves = [digest(*map(value, r)) for r in members]
        top, proofs = tree(leaves)
        tops.append(top)
        for r, leaf, proof in zip(members, leaves, proofs):
            want[r[0]] = [leaf, top, proof, len(tops) - 1]
    root, outer = tree(tops)
    df = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    leaf = manifest.leaf_digest([F.col("doc_id"), F.col("source"), F.col("text")])
    other = F.when(F.col("doc_id") % 7 == 0, F.sha2(F.lit("changed"), 256)).otherwise(leaf)
    got = manifest.proved_rows(df.select("doc_id", "source", leaf.alias("leaf"), other.alias("claimed")), levels).collect()
    assert len(got) == len(rows)
    for r in got:
        leaf, top, proof, place = want[r["doc_id"]]
        assert (r["leaf"], r["subroot"], r["root"]) == (leaf, top, root)
        assert "".join(r["proof"]).replace(manifest.GAP, "") == "".join(proof + outer[place])
        assert manifest.fold(leaf, r["proof"]) == root
        assert (r["folded_root"] == root) == (r["doc_id"] % 7 != 0)


def test_odd_rows(spark):
    columns = "doc_id long, source string, leaf string, claimed string"
    assert manifest.proved_rows(spark.createDataFrame([], columns)).count() == 0
    one = manifest.proved_rows(spark.createDataFrame([(None, None, "ab", "ab")], columns)).first()
    assert one["root"] == one["subroot"] == one["folded_root"] == "ab" and one["proof"] == []
    same = manifest.proved_rows(spark.createDataFrame([(1, "s", "ab", "ab"), (1, "s", "ab", "ab")], columns)).collect()
    assert [r["folded_root"] for r in same] == [digest("ab", "ab")] * 2
