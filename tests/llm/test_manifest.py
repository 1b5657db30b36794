from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cadence.llm.manifest import fold, leaf, manifest, proof_digest, verify

COLUMNS = ["doc_id", "source", "text"]


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def grown(nodes, width):
    """Last node, and each leaf's siblings, by literally digesting runs."""
    paths, owners = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        for k in range(len(nodes)):
            first = k - k % width
            for leaf_at in owners[k]:
                paths[leaf_at] += nodes[first:k] + nodes[k + 1 : first + width]
        nodes, owners = (
            [digest(*nodes[k : k + width]) for k in range(0, len(nodes), width)],
            [sum(owners[k : k + width], []) for k in range(0, len(owners), width)],
        )
    return nodes[0], paths


def expected(rows, width):
    def part(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0], digest(*map(part, row))))
    names = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = {x: (sorted(groups[x]), *grown([leaf for *_, leaf in sorted(groups[x])], width)) for x in names}
    root, above = grown([trees[x][1] for x in names], width)
    return sorted(
        (repr(i), leaf, subroot, root, digest(*path, *more))
        for x, more in zip(names, above)
        for (_, i, leaf), path in zip(trees[x][0], trees[x][2])
        for subroot in [trees[x][1]]
    )


def documents(sizes):
    return [(k * 7 % 1000 + 1000 * g, s, f"té\n{k}" if k % 5 else None) for g, (s, n) in enumerate(sizes) for k in range(n)]


@pytest.mark.parametrize("width", [2, 3])
@pytest.mark.parametrize(
    "rows",
    [
        documents([(None, 1), ("", 4), ("b", 28), ("é", 9), ("Z", 3), ("a", 2)]),
        documents([("only", 10)]),
        documents([("only", 1)]),
        [(1, "a", "x"), (1, "a", "x"), (1, "a", "y"), (None, "a", None), (5, "a", "z" * 100_000)],
    ],
    ids=["groups", "one group", "one row", "odd rows"],
)
def test_equals_literal_digests(spark, rows, width):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(3)
    got = verify(docs, docs, COLUMNS, width=width)
    assert all(r.verified for r in got.select("verified").collect()) or len({r[0] for r in rows}) < len(rows)
    got = got.select("doc_id", "leaf", "manifest.subroot", "manifest.root", proof_digest(F.col("manifest.proof")))
    assert sorted((repr(i), *rest) for i, *rest in got.collect()) == expected(rows, width)


def test_finds_altered_and_missing_rows(spark):
    docs = spark.createDataFrame(documents([("a", 5), ("b", 7)]), "doc_id long, source string, text string")
    received = docs.where("doc_id != 7").withColumn("text", F.when(F.col("doc_id") == 1014, "other").otherwise(F.col("text")))
    got = {r.doc_id: (r.verified, r.folded_root is None) for r in verify(docs, received, COLUMNS).collect()}
    assert {i for i, (fine, _) in got.items() if not fine} == {7, 1014}
    assert [i for i, (_, missing) in got.items() if missing] == [7]
    assert verify(docs.where("false"), docs, COLUMNS).count() == 0


def test_keeps_columns(spark):
    docs = spark.createDataFrame([(k, "s", k, "old", k) for k in range(5)], "doc_id long, source string, tree long, manifest string, n long")
    got = manifest(docs.withColumn("leaf", leaf(F.col("doc_id"))), "leaf")
    assert got.columns == ["doc_id", "source", "tree", "n", "leaf", "manifest"]
    assert [r.tree for r in got.orderBy("doc_id").collect()] == list(range(5))
    assert got.where(fold(F.col("leaf"), F.col("manifest.proof")) == F.col("manifest.root")).count() == 5
