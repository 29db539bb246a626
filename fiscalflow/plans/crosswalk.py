"""Account crosswalk: account codes that denote the same account across
code changes.

Accounts (agency, bureau, account code) are linked when, in one release,
they share an agency and an account name (compared after trimming,
lower-casing and collapsing inner white space). Linked accounts form
groups by transitive closure, computed as connected components with
min-label propagation:

- each link group (release, agency, name) takes the smallest label of its
  members, and each account the smallest label of its link groups;
- pointer jumping (an account takes its label's label) shortens long
  chains, so the number of rounds grows with the logarithm of the chain
  length rather than with the length itself;
- rounds stop when no label changes. Every round's labels are checkpointed
  to the shared checkpoint folder, which cuts the lineage and lets a lost
  executor recompute one round only.

Links are never expanded into pairs: an account joins each of its link
groups once, so a group with very many members costs one row per member.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalflow.operators.cells import wide_account_rows
from fiscalflow.session import ensure_checkpoint_dir
from fiscalflow.sources.tables import BudgetTables

NODE = ("agency_code", "bureau_code", "account_code")


def _node() -> F.Column:
    return F.struct(*[F.col(c) for c in NODE])


def normalised_name(c: str = "account_name") -> F.Column:
    """Trimmed, lower-cased, inner white space collapsed to one space."""
    return F.lower(F.trim(F.regexp_replace(F.col(c), r"\s+", " ")))


def connected_labels(membership: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, label): the smallest node of each node's component, where
    ``membership`` (group, node) links all nodes of a group."""
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint(eager=True)
    # Every round reads the links again, so they are kept apart from the sheets they come from.
    membership = membership.checkpoint(eager=True)
    while True:
        group_min = membership.join(labels, "node").groupBy("group").agg(F.min("label").alias("glabel"))
        via_groups = membership.join(group_min, "group").groupBy("node").agg(F.min("glabel").alias("candidate"))
        stepped = labels.join(via_groups, "node", "left").select(
            "node", F.least("label", F.coalesce("candidate", "label")).alias("label")
        )
        parent = stepped.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = stepped.join(parent, "label", "left").select(
            "node", F.least("label", F.coalesce("grand", "label")).alias("label")
        ).checkpoint(eager=True)
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node").where(F.col("label") != F.col("old")).count()
        labels = jumped
        if changed == 0:
            return labels


def account_line_crosswalk(tables: BudgetTables) -> DataFrame:
    """One row per account: its codes, the group id (the group's smallest
    account, written 'agency/bureau/account' with nulls as empty text) and
    the group's size."""
    wide = wide_account_rows(tables.account_sheets, tables.load_batches, tables.sheet_headers)
    rows = wide.where(F.size("years") > 0).select("base_year", *NODE, normalised_name().alias("name"))
    nodes = rows.select(_node().alias("node")).distinct()
    membership = (
        rows.where(F.col("name").isNotNull() & (F.col("name") != ""))
        .select(F.struct("base_year", "agency_code", "name").alias("group"), _node().alias("node"))
        .distinct()
    )
    labels = connected_labels(membership, nodes)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("members"))
    out = labels.join(sizes, "label")
    gid = F.concat_ws(
        "/",
        *[F.coalesce(F.col("label")[c], F.lit("")) for c in NODE],
    )
    return out.select(
        *[F.col("node")[c].alias(c) for c in NODE],
        gid.alias("group_id"),
        F.col("members").cast("bigint").alias("members"),
    )
