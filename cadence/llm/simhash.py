"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has one bit for each of 64 positions: the majority, over the
text's word shingles, of the hash bits there. Near copies share most shingles
and so differ in few bits. All pairs of fingerprints within a Hamming distance
are found by joining the binary trie of fingerprints with itself: pairs of
nodes are followed down together, the bits in which they differ are added up,
and a pair of subtrees is dropped as soon as it exceeds the distance allowed.

The trie is cut into subtrees that workers join independently. A fingerprint
is split into blocks, and each block in turn leads the trie. Two fingerprints
within the distance agree well enough in one of the blocks to meet below it
(the pigeonhole principle), so a subtree needs only the fingerprints whose
leading block equals its own or differs in the few bits allowed there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cadence.llm.components import connected_components
from cadence.llm.storage import stored

BITS = 64
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: Fingerprints of one subtree that a task holds, at least; see ``_spread``.
SUBTREE = 50_000
#: Pairs of trie nodes followed at once, and pairs of leaves below which they are compared directly.
FRONTIER, LEAVES = 1 << 19, 64


def fingerprint(text: str | None, words: int = 4) -> int:
    """SimHash of the shingles of ``words`` words, as a signed 64-bit integer.

    A-Z are lower-cased and words split at ASCII white space. Repeated shingles
    count each time. A shorter text is one shingle; one without words gives 0.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not tokens:
        return 0
    parts = max(1, len(tokens) - words + 1)
    shingles = map(b" ".join, zip(*(islice(tokens, k, None) for k in range(min(words, len(tokens))))))
    hashes = map(xxh64_intdigest, shingles, repeat(42))
    ones = np.zeros(BITS, np.int64)
    while (block := np.fromiter(islice(hashes, 1 << 16), np.uint64)).size:
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > parts).view(np.int64)[0])


def fingerprints(text: Column, words: int = 4) -> Column:
    """:func:`fingerprint` of a text column, as a long column."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(x, words) for x in texts], dtype="int64")

    return of(text)


def _blocks(distance: int) -> list[tuple[int, int, int]]:
    """Lowest bit, width and differing bits allowed of the blocks that lead the trie in turn.

    Fingerprints that exceed every block's allowance differ in more than
    ``distance`` bits altogether.
    """
    n = min(3, distance + 1)
    spare = distance - n + 1
    edges = [BITS * k // n for k in range(n + 1)]
    return [(edges[k], edges[k + 1] - edges[k], spare // n + (k < spare % n)) for k in range(n)]


def _subtrees(k: int, low: int, width: int, allowed: int) -> Column:
    """The subtrees below block ``k`` that hold a fingerprint, as structs of ``node`` and ``visits``."""
    own = F.shiftrightunsigned("fp", low)
    if width < BITS:
        own = own.bitwiseAND(F.lit((1 << width) - 1))
    flips = [sum(1 << i for i in bits) for n in range(allowed + 1) for bits in combinations(range(width), n)]
    near = F.transform(F.lit(flips).cast("array<long>"), lambda flip: own.bitwiseXOR(flip))
    # The number of the block goes above its value; a block of all bits is the only one.
    return F.transform(
        F.filter(near, lambda x: x <= own),
        lambda x: F.struct(x.bitwiseXOR(F.lit(k << 58)).alias("node"), (x != own).alias("visits")),
    )


def _members(prints: DataFrame, distance: int) -> DataFrame:
    """Each fingerprint in every subtree it must be compared in: ``node``, ``visits``, ``fp``.

    It resides below its own block and visits the nearby ones of lower value,
    so a pair of subtrees is joined in one place.
    """
    nodes = [_subtrees(k, *block) for k, block in enumerate(_blocks(distance))]
    return prints.select("fp", F.inline(F.concat(*nodes))).select("node", "visits", "fp")


def _spread(members: DataFrame, count: int) -> DataFrame:
    """Cut crowded subtrees into parts that workers hold one at a time: adds ``part``.

    A resident stays in its own part and visits the parts below; a visitor
    visits all. A subtree is crowded above ``SUBTREE`` residents or a
    ten-thousandth of all fingerprints. Each resides in three subtrees at most,
    so at most 30,000 are crowded, few enough to broadcast.
    """
    size = max(SUBTREE, count // 10_000)
    crowded = (
        members.where("not visits").groupBy("node").count().where(F.col("count") > size)
        .select("node", F.ceil(F.col("count") / size).cast("int").alias("parts"))
    )
    own = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    last = F.when(F.col("parts").isNull(), 0).when(F.col("visits"), F.col("parts") - 1).otherwise(own)
    return (
        members.join(F.broadcast(crowded), "node", "left")
        .withColumn("last", last)
        .select("node", "visits", "fp", "last", F.explode(F.sequence(F.lit(0), "last")).alias("part"))
        .select("node", "part", (F.col("visits") | (F.col("part") < F.col("last"))).alias("visits"), "fp")
    )


def _children(lo: np.ndarray, hi: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bounds of the two children of sorted ranges: zeros end and ones begin in the middle."""
    return lo, hi - (ones[hi] - ones[lo]), hi


def joined_trie(fps: np.ndarray, pairs: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of fingerprints within ``distance``, below given pairs of trie nodes.

    A node is a range of ``fps`` (unsigned), sorted within it. ``pairs`` has
    the columns lo, hi, lo, hi; equal ranges join a node with itself.
    """
    pairs = pairs[(pairs[:, 0] < pairs[:, 1]) & (pairs[:, 2] < pairs[:, 3])]
    stack = [(BITS - 1, np.column_stack([pairs, np.zeros(len(pairs), np.int64)]))]
    while stack:
        bit, front = stack.pop()
        if len(front) > FRONTIER:
            stack += [(bit, half) for half in np.array_split(front, 2)]
            continue
        small = (front[:, 1] - front[:, 0]) * (front[:, 3] - front[:, 2]) <= LEAVES
        if small.any() or bit < 0:
            a0, a1, b0, b1, _ = front[small].T
            width, area = b1 - b0, (a1 - a0) * (b1 - b0)
            at = np.arange(area.sum()) - np.repeat(np.cumsum(area) - area, area)
            width = np.repeat(width, area)
            i, j = np.repeat(a0, area) + at // width, np.repeat(b0, area) + at % width
            near = (np.bitwise_count(fps[i] ^ fps[j]) <= distance) & (i != j)
            yield i[near], j[near]
            front = front[~small]
        if not len(front):
            continue
        ones = np.concatenate([[0], np.cumsum((fps >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
        same = (front[:, 0] == front[:, 2]) & (front[:, 1] == front[:, 3])
        (a0, am, a1), (b0, bm, b1) = _children(*front[:, :2].T, ones), _children(*front[:, 2:4].T, ones)
        differ = front[:, 4]
        below = [
            np.column_stack([a0, am, b0, bm, differ]),
            np.column_stack([am, a1, bm, b1, differ]),
            np.column_stack([a0, am, bm, b1, differ + 1]),
            np.column_stack([am, a1, b0, bm, differ + 1])[~same],
        ]
        front = np.concatenate(below)
        front = front[(front[:, 0] < front[:, 1]) & (front[:, 2] < front[:, 3]) & (front[:, 4] <= distance)]
        if len(front):
            stack.append((bit - 1, front))


def _merge(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Join the groups of linked positions; ``root`` maps each position to the first of its group."""
    while True:
        a, b = root[i], root[j]
        apart = a != b
        if not apart.any():
            return
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, up := root[root]):
            root[:] = up


def _links(distance: int):
    """Task that joins subtrees, sorted by node and part with residents first, into links.

    Links that only close a circle within a batch are left out: a group of n
    near copies gives about n links, not all its pairs. Of a subtree that goes
    over several batches, the residents (a bounded number) are kept for the
    visitors that follow.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.empty(0, np.uint64)
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            node, part, visits, fp = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            fp, turn = fp.view(np.uint64), np.flatnonzero((np.diff(node) != 0) | (np.diff(part) != 0)) + 1
            starts, ends = np.concatenate([[0], turn]), np.concatenate([turn, [len(fp)]])
            guests = np.concatenate([[0], np.cumsum(visits, dtype=np.int64)])
            middle = ends - (guests[ends] - guests[starts])
            if last != (node[0], part[0]):
                kept = kept[:0]
            n = len(kept)
            fps = np.concatenate([kept, fp])
            starts, middle, ends = starts + n, middle + n, ends + n
            pairs = [np.column_stack([starts, middle, starts, middle]), np.column_stack([starts, middle, middle, ends])]
            if n:
                pairs.append(np.array([[0, n, starts[0], middle[0]], [0, n, middle[0], ends[0]]]))
            root = np.arange(len(fps))
            for i, j in joined_trie(fps, np.concatenate(pairs), distance):
                _merge(root, i, j)
            linked = np.flatnonzero(root != np.arange(len(fps)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(fps[linked].view(np.int64)), pa.array(fps[root[linked]].view(np.int64))], ["a", "b"]
            )
            own = fps[starts[-1] : middle[-1]]
            kept = np.sort(np.concatenate([kept, own])) if len(starts) == 1 else own.copy()
            last = (node[-1], part[-1])

    return run


def near_links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fp`` within ``distance`` bits of each other."""
    members = _spread(_members(prints, distance), prints.count())
    placed = members.repartition("node", "part").sortWithinPartitions("node", "part", "visits", F.col("fp") < 0, "fp")
    return placed.mapInArrow(_links(distance), "a long, b long")


def similar_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, distance: int = 4
) -> DataFrame:
    """One row for each document: its id, ``fp``, ``content`` and ``component_id``.

    ``fp`` is the fingerprint (long) and ``content`` a hash of the text, which
    tells rows of one id apart. Documents are linked when their fingerprints
    differ in at most ``distance`` bits; ``component_id`` is the smallest id
    reachable over such links, NULL ids aside. Texts without words, NULL ones
    included, have fingerprint 0 and are linked like any other. An empty table
    gives no rows.
    """
    marked = stored(
        docs.select(
            F.col(id_col).alias("doc_id"), fingerprints(text_col, words).alias("fp"), F.xxhash64(text_col).alias("content")
        ),
        "fingerprints",
    )
    least = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    roots = connected_components(near_links(least.select("fp"), distance)).withColumnRenamed("node", "fp")
    rooted = least.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    component = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return marked.join(rooted.join(component, "root").select("fp", "root", "component_id"), "fp")


def without_near_copies(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """Keep one document of each group of near copies: that of the smallest ``doc_id``.

    Of several texts under that id, the one with the smallest hash stays; NULL
    ids come last. Columns and texts are unchanged. Rows equal in both id and
    text stay together, so remove exact copies first.
    """
    groups = similar_groups(docs, words=words, distance=distance)
    first = groups.groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "content")).alias("first")
    )
    stay = first.select(F.col("first.doc_id").alias("stays"), F.col("first.content").alias("as"))
    return docs.join(stay, docs["doc_id"].eqNullSafe(stay["stays"]) & (F.xxhash64(docs["text"]) == stay["as"]), "left_semi")


def simhash_components_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document.

    Shingles of four words, fingerprints within four bits. Columns: ``doc_id``,
    ``fingerprint`` (16 lower-case hex digits), ``component_id``.
    """
    groups = similar_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
