"""A Merkle manifest: one digest for a whole table, and a short proof for every row.

Rows are leaves. In each group they stand in order, and every run of consecutive
nodes gets their common digest as parent, until one node is left; the groups' last
nodes form one more tree. Whoever knows the last digest, the root, can tell from a
row and its proof whether the row was altered, without reading any other.

Each level is a table of nodes with their places. A node finds its siblings by
equijoins with itself, on places shifted within the run, and the first node of a
run becomes the parent. Proofs go the other way, from the root down: a node's proof
is its siblings, then its parent's proof.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.storage import stored

#: Siblings of a row up to the root: at each level those before it and those after it, joined.
PROOF = "array<struct<before: string, after: string>>"


def digest(*parts: Column | str) -> Column:
    """SHA-256 of all parts in a row, as lower-case hex."""
    return F.sha2(F.concat(*parts), 256)


def leaf(*columns: Column) -> Column:
    """Digest of a row's values, each with its length, so that no two rows read alike; NULL is ``-``."""

    def part(value: Column) -> Column:
        value = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return digest(*map(part, columns))


def fold(node: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, node, lambda now, level: digest(level["before"], now, level["after"]))


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``place``, counted from 0 in each ``tree``, and ``n``, the tree's size.

    Sorted by range, the rows of a tree are consecutive, so their places follow from
    their places in the task and one count for each tree and task. A large tree is
    spread over many tasks.
    """
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered = stored(ordered.withColumn("row_id", F.monotonically_increasing_id()), "ordered-leaves")
    ordered = ordered.withColumn("task", F.expr("row_id >> 33"))
    counts = ordered.groupBy("tree", "task").agg(F.min("row_id").alias("from"), F.count(F.lit(1)).alias("own"))
    tree = Window.partitionBy("tree")
    before = F.sum("own").over(tree.orderBy("task")) - F.col("own")
    starts = counts.select("tree", "task", (F.col("from") - before).alias("start"), F.sum("own").over(tree).alias("n"))
    return ordered.join(starts, ["tree", "task"]).withColumn("place", F.expr("row_id - start")).drop("row_id", "task", "start")


def with_siblings(nodes: DataFrame, width: int) -> DataFrame:
    """Nodes of one level with ``before`` and ``after``, the digests of their siblings on either side."""
    slot, found = F.col("place") % width, nodes
    for k in range(1, width):
        other = nodes.select("tree", F.col("place").alias("sibling"), F.col("node").alias(f"node_{k}"))
        shifted = F.col("place") - slot + (slot + k) % width
        found = found.withColumn("sibling", shifted).join(other, ["tree", "sibling"], "left").drop("sibling")
    # Counted round the run, the k-th sibling stands before the node if the count passes the run's end.
    siblings = {k: F.coalesce(f"node_{k}", F.lit("")) for k in range(1, width)}
    before = F.concat(*(F.when(slot + k >= width, node).otherwise("") for k, node in siblings.items()))
    after = F.concat(*(F.when(slot + k < width, node).otherwise("") for k, node in siblings.items()))
    return found.select(*nodes.columns, before.alias("before"), after.alias("after"))


def grow(leaves: DataFrame, width: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """All trees over ``leaves`` (``tree``, ``place``, ``n``, ``node`` and others), level by level.

    Returns the levels, nodes with their siblings, and for each level, and the one
    above the last, the trees that have but one node there.
    """
    nodes, levels, tops = leaves, [], [leaves.where("n = 1")]
    while not (several := nodes.where("n > 1")).isEmpty():
        levels.append(stored(with_siblings(several, width), "level"))
        nodes = levels[-1].where(F.col("place") % width == 0).select(
            "tree",
            F.expr(f"place div {width}").alias("place"),
            F.expr(f"(n + {width - 1}) div {width}").alias("n"),
            digest("before", "node", "after").alias("node"),
        )
        tops.append(nodes.where("n = 1"))
    return levels, tops


def with_proofs(levels: list[DataFrame], tops: list[DataFrame], above: DataFrame, width: int) -> DataFrame:
    """The leaves with ``proof``, given the proof of each tree's last node (``above``: ``tree``, ``proof`` and others)."""
    nodes = tops[-1].join(above, "tree")
    others = [c for c in above.columns if c not in ("tree", "proof")]
    for level, top in zip(reversed(levels), reversed(tops[:-1])):
        parents = nodes.select("tree", F.col("place").alias("parent"), F.col("proof").alias("rest"), *others)
        own = F.array(F.struct("before", "after"))
        below = level.withColumn("parent", F.expr(f"place div {width}")).join(stored(parents, "proofs"), ["tree", "parent"])
        below = below.withColumn("proof", F.concat(own, "rest")).drop("parent", "rest", "before", "after")
        nodes = below.unionByName(top.join(above, "tree"))
    return nodes


def manifest(rows: DataFrame, leaf_col: str, id_col: str = "doc_id", group_col: str = "source", width: int = 3) -> DataFrame:
    """All rows and columns of ``rows``, with ``manifest`` added: ``subroot``, ``root`` and ``proof``.

    ``leaf_col`` holds each row's digest (see :func:`leaf`). In a group, rows ascend by
    id, NULL first, and rows that share an id by digest; groups ascend by the bytes of
    their names, a NULL group first. ``width`` nodes have a common parent; a lone node
    is not digested again. An empty table has no root and gives no rows. An existing
    column ``manifest`` is replaced. Rows move with all their columns, so leave out long ones.
    """
    group = F.col(group_col).cast("string")
    leaves = rows.select(
        F.coalesce(F.concat(F.lit("="), group), F.lit("-")).alias("tree"),
        F.col(id_col).alias("id"),
        F.col(leaf_col).alias("node"),
        F.struct(*(rows[c] for c in rows.columns if c != "manifest")).alias("row"),
    )
    # Stored first, as sorting by range reads its input twice.
    levels, tops = grow(numbered(stored(leaves, "leaves"), "id", "node"), width)
    subroots = reduce(DataFrame.unionAll, (top.select("tree", "node") for top in tops))
    groups = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "node")
    group_levels, group_tops = grow(numbered(stored(groups, "subroots"), "group"), width)
    root = reduce(DataFrame.unionAll, (top.select("node") for top in group_tops))
    start = root.select(F.lit("").alias("tree"), F.col("node").alias("root"), F.array().cast(PROOF).alias("proof"))
    above = with_proofs(group_levels, group_tops, start, width)
    above = stored(above.select(F.col("group").alias("tree"), F.col("node").alias("subroot"), "root", "proof"), "groups")
    return with_proofs(levels, tops, above, width).select("row.*", F.struct("subroot", "root", "proof").alias("manifest"))


def verify(docs: DataFrame, received: DataFrame, columns: list[str], id_col: str = "doc_id", group_col: str = "source", width: int = 3) -> DataFrame:
    """Check the rows of ``received`` against the manifest of ``docs``, over ``columns``.

    One row for each of ``docs``: its id, ``leaf``, ``manifest`` (see :func:`manifest`),
    ``folded_root``, which follows from the row as received and the original proof, and
    ``verified``, whether that is the root. A row that was not received has no
    ``folded_root``. Of received rows that share an id, one counts.
    """
    digests = docs.select(id_col, group_col, leaf(*map(docs.__getitem__, columns)).alias("leaf"))
    now = received.select(F.col(id_col).alias("received_id"), leaf(*map(received.__getitem__, columns)).alias("received_leaf"))
    now = now.groupBy("received_id").agg(F.min("received_leaf").alias("received_leaf"))
    both = digests.join(now, F.col(id_col).eqNullSafe(F.col("received_id")), "left").drop("received_id")
    folded = fold(F.col("received_leaf"), F.col("manifest.proof"))
    rows = manifest(both, "leaf", id_col, group_col, width).withColumn("folded_root", folded)
    return rows.select(id_col, "leaf", "manifest", "folded_root", F.coalesce(F.expr("folded_root = manifest.root"), F.lit(False)).alias("verified"))


def proof_digest(proof: Column) -> Column:
    """One digest of all siblings in a proof, from the row to the root and left to right."""
    return digest(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""))
