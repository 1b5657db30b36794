"""Passages that several documents share, exactly or nearly.

Paragraphs are found in two ways, and equal documents count once for both:

- **Lines.** Every line is signed by MinHash over its five-word shingles. Lines that
  collide in one of several bands are verified by exact Jaccard similarity and
  clustered into connected components, so near copies are found as well.
- **Runs inside lines.** Of every stretch of text, the 20 words with the smallest hash
  stand for it. Stretches overlap, so every shared run of 31 words has at least one such
  passage in common. Only hashes and places move; words around a shared passage
  then tell how far the run reaches.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.llm.components import connected_components
from cadence.llm.storage import stored

#: Words of a shingle and of a passage; starts of passages in a stretch.
SHINGLE, WORDS, STRETCH = 5, 20, 12
#: The fewest words of a shared run: any so long holds a whole stretch.
LEAST = WORDS + STRETCH - 1
#: Least share of the pairs at the similarity asked for that the bands find; more of the closer ones.
RECALL = 0.98
#: Lines of one band compared in one task; larger groups are compared block by block.
BLOCK = 1000
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
PASSAGES = "key array<long>, start array<int>"
LINES = "line array<long>, start array<int>, end array<int>, bands array<array<long>>, shingles array<array<int>>"


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = hashes * np.uint64(0x9E3779B97F4A7C15)
    return hashes ^ (hashes >> np.uint64(29))


def _word_hashes(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, and the number of words before each line and after the last."""
    lines = [x.split() for x in (text or "").encode("utf-8", "replace").translate(LOWER).split(b"\n")]
    ends = np.cumsum([0, *map(len, lines)])
    return np.fromiter((crc32(w) for line in lines for w in line), np.uint64, ends[-1]), ends


def _joined(hashes: np.ndarray, count: int, step: int = 1) -> np.ndarray:
    """One hash of every ``count`` values that lie ``step`` apart."""
    n = max(len(hashes) - (count - 1) * step, 0)
    joined = np.zeros(n, np.uint64)
    for k in range(count):
        joined = _mixed(joined ^ hashes[k * step : k * step + n])
    return joined


def minhash_passages(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of the passages that stand for a text's stretches."""
    keys = _joined(_joined(_word_hashes(text)[0], SHINGLE), WORDS // SHINGLE, SHINGLE)
    if not len(keys):
        return keys.view(np.int64), np.zeros(0, np.int32)
    stretches = np.lib.stride_tricks.sliding_window_view(keys, min(STRETCH, len(keys)))
    at = np.unique(stretches.argmin(axis=1) + np.arange(len(stretches)))
    return keys[at].view(np.int64), at.astype(np.int32)


def band_rows(bands: int, similarity: float) -> int:
    """The most MinHashes in a band with which ``bands`` bands reach ``RECALL``; four for eight bands and 0.8."""
    rows = 1
    while similarity < 1 and 1 - (1 - similarity ** (rows + 1)) ** bands >= RECALL:
        rows += 1
    return rows


def signed_lines(text: str | None, bands: int, rows: int) -> tuple[list, ...]:
    """Hash, first and last word, band keys and distinct shingles of each line of at least ``LEAST`` words."""
    words, ends = _word_hashes(text)
    long = np.flatnonzero(np.diff(ends) >= LEAST)
    if not len(long):
        return [], [], [], [], []
    starts, ends = ends[long], ends[long + 1]
    shingles = _joined(words, SHINGLE)
    keys = []
    for band in range(bands):
        least = _of_lines(np.minimum, shingles * _seeds(band, rows)[:, None], starts, ends - SHINGLE + 1)
        key = np.full(len(long), band, np.uint64)
        for row in least:
            key = _mixed(key ^ row)
        keys.append(key)
    places = np.arange(len(words), dtype=np.uint64)
    places[starts[0] :] -= np.repeat(starts, np.diff([*starts, len(words)])).astype(np.uint64)
    names = _of_lines(np.bitwise_xor, _mixed(words ^ _mixed(places + np.uint64(1))), starts, ends)
    short = (shingles >> np.uint64(32)).astype(np.uint32).view(np.int32)
    sets = [np.unique(short[a : b - SHINGLE + 1]) for a, b in zip(starts, ends)]
    return names.view(np.int64), starts, ends, list(np.stack(keys, axis=1).view(np.int64)), sets


def _seeds(band: int, rows: int) -> np.ndarray:
    """Odd factors, each of which orders all hashes differently."""
    return _mixed(np.arange(band * rows + 1, band * rows + rows + 1, dtype=np.uint64)) | np.uint64(1)


def _of_lines(reduce: np.ufunc, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``reduce`` over the last axis of ``values``, from each start to its end."""
    edges = np.stack([starts, ends], axis=1).ravel()
    edges = edges[: -1 if edges[-1] >= values.shape[-1] else None]
    return reduce.reduceat(values, edges, axis=-1)[..., ::2]


def _passages(text: Column) -> Column:
    @F.pandas_udf(PASSAGES)
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([minhash_passages(x) for x in texts], columns=["key", "start"], dtype=object)

    return of(text)


def _lines(text: Column, bands: int, rows: int) -> Column:
    @F.pandas_udf(LINES)
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([signed_lines(x, bands, rows) for x in texts], columns=["line", "start", "end", "bands", "shingles"], dtype=object)

    return of(text)


def _surroundings(text: Column, starts: Column) -> Column:
    """Word hashes of the passages that begin at ``starts``, with the words of a stretch on both sides; 0 beyond the text."""

    @F.pandas_udf("array<binary>")
    def of(texts: pd.Series, starts: pd.Series) -> pd.Series:
        found = []
        for text, places in zip(texts, starts):
            words = np.pad(_word_hashes(text)[0].astype(np.uint32), STRETCH)
            found.append([words[a : a + WORDS + 2 * STRETCH].tobytes() for a in places])
        return pd.Series(found, dtype=object)

    return of(text, starts)


def _reach(own: Column, first: Column) -> Column:
    """How many words before and after a passage agree in two surroundings, and whether it does itself."""

    @F.pandas_udf("before int, after int, equal boolean")
    def of(own: pd.Series, first: pd.Series) -> pd.DataFrame:
        a, b = (np.frombuffer(b"".join(x), np.uint32).reshape(len(x), -1) for x in (own, first))
        same = (a == b) & (a != 0)
        before = np.cumprod(same[:, STRETCH - 1 :: -1], axis=1).sum(axis=1)
        after = np.cumprod(same[:, STRETCH + WORDS :], axis=1).sum(axis=1)
        equal = (a == b)[:, STRETCH : STRETCH + WORDS].all(axis=1)
        return pd.DataFrame({"before": before, "after": after, "equal": equal})

    return of(own, first)


def _place(start: str = "start") -> Column:
    """Order of places: by document id, NULL last."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "document", start)


def shared_runs(texts: DataFrame) -> DataFrame:
    """Runs of ``texts`` that stand in an earlier document too: ``document``, ``start``, ``end``, ``first`` and the run's ``first_start`` there."""
    found = texts.select("document", _passages(F.col("text")).alias("p")).select("document", F.inline(F.arrays_zip("p.key", "p.start")))
    found = found.toDF("document", "key", "start")
    # Keys alone are counted first, where copies combine before they move.
    shared = found.groupBy("key").agg(F.min("document").alias("a"), F.max("document").alias("b")).where("a != b").select("key")
    places = found.join(stored(shared, "shared-keys"), "key").groupBy("document").agg(F.collect_set(F.struct("key", "start")).alias("places"))
    around = F.arrays_zip(F.col("places.key").alias("key"), F.col("places.start").alias("start"), _surroundings(F.col("text"), F.col("places.start")).alias("around"))
    candidates = stored(texts.join(places, "document").select("doc_id", "document", F.inline(around)), "candidates")

    first = candidates.groupBy("key").agg(F.min_by(F.struct("doc_id", "document", "start", "around"), _place()).alias("first"))
    both = candidates.join(first, "key").where("document != first.document")
    both = both.withColumn("reach", _reach(F.col("around"), F.col("first.around"))).where("reach.equal")
    return both.select(
        "doc_id",
        "document",
        (F.col("start") - F.col("reach.before")).alias("start"),
        (F.col("start") + WORDS + F.col("reach.after")).alias("end"),
        F.struct("first.doc_id", "first.document").alias("first"),
        (F.col("first.start") - F.col("reach.before")).alias("first_start"),
        (F.col("first.start") + WORDS + F.col("reach.after")).alias("first_end"),
    )


def _similar(a: Column, b: Column, similarity: float) -> Column:
    common = F.size(F.array_intersect(a, b))
    return common >= similarity * (F.size(a) + F.size(b) - common)


def _links_between_groups(similarity: float):
    """Links of lines with different roots; the lines of the largest root are only looked up."""

    def of(lines: pd.DataFrame) -> pd.DataFrame:
        roots, names = lines["root"].to_numpy(), lines["line"].to_numpy()
        sizes = lines["shingles"].map(len).to_numpy()
        shingles = np.concatenate(lines["shingles"].to_numpy())
        order = np.argsort(shingles, kind="stable")
        owners, ordered = np.repeat(np.arange(len(lines)), sizes)[order], shingles[order]
        values, counts = np.unique(roots, return_counts=True)
        found = []
        for k in np.flatnonzero(roots != values[counts.argmax()]):
            own = lines["shingles"].iat[k]
            low, high = np.searchsorted(ordered, own), np.searchsorted(ordered, own, "right")
            common = np.bincount(np.concatenate([owners[a:b] for a, b in zip(low, high)]), minlength=len(lines))
            close = (common >= similarity * (sizes + sizes[k] - common)) & (roots != roots[k])
            found += [(names[k], names[j]) for j in np.flatnonzero(close)[np.unique(roots[close], return_index=True)[1]]]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return of


def line_clusters(lines: DataFrame, similarity: float) -> DataFrame:
    """``node`` and ``root`` of the distinct lines linked by a Jaccard similarity of ``similarity``.

    In every band, each line is compared with one chosen at random. Those unlike it are then
    compared with all others of the band, in blocks of bounded size.
    """
    members = lines.select("line", F.explode("bands").alias("band")).distinct()
    chosen = members.groupBy("band").agg(F.min_by("line", F.xxhash64("band", "line")).alias("chosen"), F.count("line").alias("n")).where("n > 1")
    members = stored(members.join(chosen, "band"), "banded-lines")
    sets = lines.join(members.select("line").distinct(), "line", "left_semi").select("line", "shingles")
    sets = stored(sets.dropDuplicates(["line"]), "line-shingles")
    pairs = members.where("line != chosen").select("line", "chosen").distinct()
    pairs = pairs.join(sets, "line").join(sets.toDF("chosen", "others"), "chosen")
    links = stored(pairs.where(_similar(F.col("shingles"), F.col("others"), similarity)).select(F.col("line").alias("a"), F.col("chosen").alias("b")), "line-links")

    linked = links.select(F.col("a").alias("line"), F.col("b").alias("chosen"), F.col("b").alias("root"))
    members = members.where("n > 2").join(linked, ["line", "chosen"], "left").withColumn("root", F.coalesce("root", "line"))
    apart = members.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("band")
    blocks = F.ceil(F.col("n") / BLOCK)
    own = F.pmod(F.xxhash64("line"), blocks)
    apart = members.join(apart, "band").select("band", "line", "root", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    apart = apart.select("band", "line", "root", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).join(sets, "line")
    more = apart.groupBy("band", "i", "j").applyInPandas(_links_between_groups(similarity), "a long, b long")
    return connected_components(links.unionAll(more))


def near_lines(texts: DataFrame, bands: int, similarity: float) -> DataFrame:
    """Lines of ``texts`` equal or similar to one of an earlier document, in the columns of :func:`shared_runs`."""
    parts = ["line", "start", "end", "bands", "shingles"]
    lines = texts.select("doc_id", "document", _lines(F.col("text"), bands, band_rows(bands, similarity)).alias("p"))
    lines = stored(lines.select("doc_id", "document", F.inline(F.arrays_zip(*(F.col(f"p.{x}").alias(x) for x in parts)))), "lines")
    roots = line_clusters(lines, similarity).withColumnRenamed("node", "line")
    places = lines.select("doc_id", "document", "line", "start", "end").join(roots, "line")
    first = places.groupBy("root").agg(F.min_by(F.struct("doc_id", "document", "start", "end"), _place()).alias("first"))
    return (
        places.join(first, "root")
        .where("document != first.document")
        .select("doc_id", "document", "start", "end", F.struct("first.doc_id", "first.document").alias("first"), F.col("first.start").alias("first_start"), F.col("first.end").alias("first_end"))
    )


def shared_passages(docs: DataFrame, bands: int = 8, similarity: float = 0.8) -> DataFrame:
    """Spans of at least 31 words that other documents of ``docs`` (``doc_id``, ``text``) share.

    One row for each span: ``doc_id``, ``start`` and ``end`` (words counted from
    0, end exclusive), ``component_id`` (the smallest id among the earlier documents
    that have any of it) and ``removed``. Where ``removed`` is true, an earlier document
    has the words, or a line with that ``similarity``; where it is false, this document is
    the first that has them. Overlapping spans of one kind are one span. Whoever deletes the removed
    spans keeps one copy of everything. Without ``bands``, only equal words count. NULL texts and those under 31 words have no spans.
    Rows equal in id and text count as one document; NULL ids come last and can share too.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("document"))
    n_words = F.regexp_count("text", F.lit(r"[^\x09-\x0D ]+"))
    copies = docs.select("doc_id", "document", F.sha2("text", 256).alias("content"), n_words.alias("end")).where(F.col("end") >= LEAST)
    first = copies.groupBy("content").agg(F.min_by(F.struct("doc_id", "document"), F.struct(F.col("doc_id").isNull(), "doc_id")).alias("first"), F.max("document").alias("a"), F.min("document").alias("b"))
    copies = copies.join(first.where("a != b").select("content", "first"), "content").where("document != first.document")
    copies = stored(copies.select("doc_id", "document", F.lit(0).alias("start"), "end", "first", F.lit(0).alias("first_start"), F.col("end").alias("first_end")), "equal-documents")
    texts = docs.join(copies.select("document"), "document", "left_anti")

    found = copies.unionAll(shared_runs(texts))
    if bands:
        found = found.unionAll(near_lines(texts, bands, similarity))
    found = stored(found, "shared-places")
    spans = found.select("doc_id", "document", "start", "end", "first.doc_id", F.lit(True)).unionAll(
        found.select("first.doc_id", "first.document", "first_start", "first_end", "first.doc_id", F.lit(False))
    )
    spans = spans.toDF("doc_id", "document", "start", "end", "component_id", "removed").distinct()
    in_order = Window.partitionBy("document", "removed").orderBy("start", "end")
    before = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start") > before, F.lit(True)).cast("int")
    spans = spans.withColumn("begins", begins).withColumn("span", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    spans = (
        spans.groupBy("document", "removed", "span")
        .agg(F.first("doc_id").alias("doc_id"), F.min("start").alias("start"), F.max("end").alias("end"), F.min("component_id").alias("component_id"))
        .where(F.col("end") - F.col("start") >= LEAST)
    )
    # At a run's edges, other words may stand for it in the first document than in the later
    # ones. The second document then seems to be the first, within a span it has from the first.
    to_here = Window.partitionBy("document").orderBy("start", F.desc("removed")).rowsBetween(Window.unboundedPreceding, 0)
    covered = F.coalesce(F.max(F.when(F.col("removed"), F.col("end"))).over(to_here) >= F.col("end"), F.lit(False))
    spans = spans.withColumn("covered", covered).where("removed OR NOT covered")
    return spans.select("doc_id", "start", "end", "component_id", "removed")


def shared_passages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that documents share with others; see :func:`shared_passages` for the columns."""
    return shared_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
