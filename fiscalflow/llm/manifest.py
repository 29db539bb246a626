"""Merkle manifest of a dataset: digests by which anyone can check single rows.

Rows are leaves of a tree per source, and the trees' tops are leaves of one more
tree, whose top stands for the whole dataset. Leaves are numbered in order without
gathering a source anywhere. Blocks of 4096 leaves are reduced to single nodes, and
only these nodes go through the upper levels. Each block then meets the nodes that
its proofs need from outside in one task, which builds the lower levels, joins the
proofs and folds them.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fiscalflow.llm.frames import stored

#: Nodes that become one, and the levels of a block.
FAN, LEVELS = 16, 3
#: In a proof's runs, where the node that is being proved belongs.
GAP = "*"


def leaf_digest(columns: list[Column]) -> Column:
    """The digest of a row: each value with its length in bytes before it, null
    as ``-``, so that no two rows are written alike."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]), 256)


def numbered(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, their position from 0 within their ``tree``.

    The sorted rows are numbered in each partition; how many rows of a tree lie
    in the partitions before is known from one count per partition and tree."""
    part = F.shiftright("row_id", 33)
    ordered = stored(rows.orderBy(tree, *order).withColumn("row_id", F.monotonically_increasing_id()), "manifest").withColumn("part", part)
    runs = ordered.groupBy("part", tree).agg(F.count("*").alias("n"), F.min("row_id").alias("first"))
    before = F.sum("n").over(Window.partitionBy(tree).orderBy("part")) - F.col("n")
    runs = stored(runs.select("part", tree, "first", before.alias("before"), F.sum("n").over(Window.partitionBy(tree)).alias("leaves")), "manifest")
    return ordered.join(runs, ["part", tree]).withColumn("place", F.col("row_id") - F.col("first") + F.col("before")).drop("row_id", "part", "first", "before")


def upper_levels(nodes: DataFrame, most: int) -> DataFrame:
    """``tree, place, top, proof`` for ``nodes`` (``tree, place, nodes, node``,
    where ``nodes`` is their number in the tree and ``most`` the largest such
    number). The proof has a run of siblings per level, lowest first."""
    if most <= 1:
        return nodes.select("tree", "place", F.col("node").alias("top"), F.array().cast("array<string>").alias("proof"))
    nodes = stored(nodes, "manifest")
    up = F.floor(F.col("place") / FAN)
    siblings = F.transform(F.array_sort(F.collect_list(F.struct("place", "node"))), lambda x: x["node"])
    runs = stored(nodes.where("nodes > 1").groupBy("tree", "nodes", up.alias("up")).agg(siblings.alias("run")), "manifest")
    parents = runs.select("tree", F.col("up").alias("place"), F.ceil(F.col("nodes") / FAN).alias("nodes"), F.sha2(F.array_join("run", ""), 256).alias("node"))
    above = upper_levels(parents, -(-most // FAN)).withColumnRenamed("place", "up")
    own = F.array_join(F.transform("run", lambda node, i: F.when(i == F.col("place") % FAN, GAP).otherwise(node)), "")
    found = nodes.where("nodes > 1").withColumn("up", up).join(runs.drop("nodes"), ["tree", "up"]).join(above, ["tree", "up"])
    return found.select("tree", "place", "top", F.concat(F.array(own), "proof").alias("proof")).unionByName(upper_levels(nodes.where("nodes = 1"), 1))


def next_level(nodes: Column) -> Column:
    """Every ``FAN`` neighbours of an array of nodes as one node."""
    last = F.floor((F.size(nodes) - 1) / FAN).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.sha2(F.array_join(F.slice(nodes, i * FAN + 1, FAN), ""), 256))


def reduced(leaves: Column, alone: Column, levels: int) -> Column:
    """The node that a block's ``leaves`` become: after all its levels, or if the
    block is all its tree has, as soon as one node is left."""
    for _ in range(levels):
        leaves = F.when(alone & (F.size(leaves) == 1), leaves).otherwise(next_level(leaves))
    return leaves[0]


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def fold(node: str, proof: list[str]) -> str:
    """The top that ``proof`` gives for a leaf; the dataset's root if the leaf is
    what it was when the manifest was made."""
    for run in proof:
        node = digest(run.replace(GAP, node))
    return node


def prove_blocks(leaves: pd.DataFrame, outer: pd.DataFrame, levels: int) -> pd.DataFrame:
    """Proofs and folded roots of the ``leaves`` of some blocks. ``outer`` has
    what lies above each block."""
    above = {(t, b): rest for t, b, *rest in outer[["tree", "block", "subroot", "root", "proof"]].itertuples(index=False, name=None)}
    results = []
    for key, block in leaves.sort_values("place").groupby(["tree", "block"], sort=False):
        subroot, root, outside = above[key]
        level, runs, alone = list(block["leaf"]), [], block["leaves"].iat[0] <= FAN**levels
        for _ in range(levels):
            if alone and len(level) == 1:
                break
            runs.append([level[i : i + FAN] for i in range(0, len(level), FAN)])
            level = [digest("".join(run)) for run in runs[-1]]
        proofs = []
        for i in range(len(block)):
            proof = []
            for level_runs in runs:
                i, own = divmod(i, FAN)
                run = level_runs[i]
                proof.append("".join([*run[:own], GAP, *run[own + 1 :]]))
            proofs.append([*proof, *outside])
        results.append(block.assign(subroot=subroot, root=root, proof=proofs, folded_root=list(map(fold, block["claimed"], proofs))))
    columns = ["doc_id", "leaf", "subroot", "root", "proof", "folded_root"]
    return pd.concat(results)[columns] if results else pd.DataFrame(columns=columns)


def proved_rows(rows: DataFrame, levels: int = LEVELS) -> DataFrame:
    """``doc_id, leaf, subroot, root, proof, folded_root`` for every row of
    ``rows`` (``doc_id, source, leaf, claimed``).

    Leaves are ordered by ``doc_id``, null first, and every ``FAN`` neighbours
    become one node until one is left, the source's ``subroot``. Subroots, in the
    order of their sources, null first, become the ``root`` in the same way.
    ``proof`` has the run of siblings of every level from the leaf up, with a gap
    where the leaf's own branch belongs, and ``folded_root`` is what it gives for
    the leaf ``claimed``: the root, if that is the true leaf.

    Equal rows are leaves each; rows with one ``doc_id`` are ordered by their
    digests. An empty table gives no rows. A task holds the leaves below
    ``levels`` levels, and a few times as many by chance.
    """
    size = FAN**levels
    tree = F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), "source"))
    # The number of each row spreads equal rows over the sorted partitions.
    rows = stored(rows.select("doc_id", "leaf", "claimed", tree.alias("tree"), F.monotonically_increasing_id().alias("row")), "manifest")
    leaves = stored(numbered(rows, "tree", ["doc_id", "leaf", "row"]).withColumn("block", F.floor(F.col("place") / size)), "manifest")
    gathered = F.transform(F.array_sort(F.collect_list(F.struct("place", "leaf"))), lambda x: x["leaf"])
    blocks = leaves.groupBy("tree", "block", "leaves").agg(gathered.alias("gathered"))
    blocks = blocks.select("tree", F.col("block").alias("place"), F.ceil(F.col("leaves") / size).alias("nodes"), reduced(F.col("gathered"), F.col("leaves") <= size, levels).alias("node"))
    blocks = stored(blocks, "manifest")
    most = blocks.agg(F.max("nodes")).first()[0] or 0
    inner = stored(upper_levels(blocks, most), "manifest")
    tops = numbered(inner.where("place = 0").select("tree", F.col("top").alias("node"), F.lit("").alias("all")), "all", ["tree"])
    tops = stored(tops.select(F.col("all"), "place", F.col("leaves").alias("nodes"), "node", "tree"), "manifest")
    outer = upper_levels(tops.select(F.col("all").alias("tree"), "place", "nodes", "node"), tops.count())
    outer = outer.select("place", F.col("top").alias("root"), F.col("proof").alias("outer")).join(tops.select("place", "tree"), "place").drop("place")
    above = inner.join(outer, "tree").select("tree", F.col("place").alias("block"), F.col("top").alias("subroot"), "root", F.concat("proof", "outer").alias("proof"))
    # Blocks of small sources share a group, so that there are no more groups than the leaves need.
    groups = leaves.count() // size + 1
    group = F.pmod(F.xxhash64("tree", "block"), F.lit(groups)).alias("group")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return leaves.groupBy(group).cogroup(above.groupBy(group)).applyInPandas(
        lambda inside, outside: prove_blocks(inside, outside, levels),
        f"doc_id {kind}, leaf string, subroot string, root string, proof array<string>, folded_root string"
    )
