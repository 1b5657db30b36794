"""Runs of lines that repeat across the corpus.

A run of two lines or more repeats exactly where each pair of neighbouring lines
in it does, so pairs are all that must be looked up, wherever a run begins or ends
and whatever surrounds it. Only hashes of pairs move at first; pairs whose hash
occurs again are compared as bytes. Lines of all but a pair's first occurrence are
removed, which leaves every line where it occurs first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.storage import stored


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once a row however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def pairs(text: Column) -> Column:
    """Each line of a text with the next, as structs of ``line`` (of the first, from 1) and ``hash``, NULL if both are empty."""

    def of(lines: Column) -> Column:
        def pair(following: Column, k: Column) -> Column:
            line = F.get(lines, k)
            return F.struct((k + 1).alias("line"), F.when((line != "") | (following != ""), F.xxhash64(line, following)).alias("hash"))

        return F.transform(F.slice(lines, 2, F.size(lines)), pair)

    return _once(_lines(text), of)


def _with_lines(docs: DataFrame, lines: DataFrame, how: str) -> DataFrame:
    """Rows of ``docs`` as ``row``, with the ``lines`` listed for their ``doc_id`` and ``content``."""
    lines = lines.withColumnsRenamed({"doc_id": "of", "content": "as"})
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    same = F.col("row")["doc_id"].eqNullSafe(F.col("of")) & (F.xxhash64(F.col("row")["text"]) == F.col("as"))
    # Merge joins at every size: what is sent to all workers would grow with the corpus.
    return rows.join(lines.hint("merge"), same, how)


def repeated_pairs(docs: DataFrame) -> DataFrame:
    """Every occurrence but the first of two neighbouring lines.

    Columns: ``doc_id``, ``content`` (a hash of the whole text) and ``line``, the
    first of the two. The first occurrence is that of the smallest ``doc_id``, then
    hash, then line; NULL ids come last. Pairs of empty lines don't count.
    """
    found = docs.select("doc_id", F.xxhash64("text").alias("content"), F.inline(pairs(docs["text"]))).where("hash IS NOT NULL")
    # Copies combine before they move, and only hashes do.
    again = stored(found.groupBy("hash").count().where(F.col("count") > 1).select("hash"), "repeated-hashes")
    places = found.join(again.hint("merge"), "hash").groupBy("doc_id", "content").agg(F.collect_set("line").alias("lines"))  # of one text

    def texts(lines: Column) -> Column:
        return F.transform("lines", lambda k: F.struct(k.alias("line"), F.concat_ws("\n", F.get(lines, k - 1), F.get(lines, k)).alias("pair")))

    joined = _with_lines(docs.select("doc_id", "text"), stored(places, "repeated-places"), "inner")
    candidates = joined.select("row.doc_id", F.col("as").alias("content"), F.inline(_once(_lines(F.col("row")["text"]), texts)))
    candidates = stored(candidates.withColumn("hash", F.xxhash64("pair")), "repeated-pairs")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "content", "line")
    first = candidates.groupBy("hash", "pair").agg(F.min(place).alias("first"))
    return candidates.join(first, ["hash", "pair"]).where(place != F.col("first")).select("doc_id", "content", "line")


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs`` (``doc_id``, ``text``) without the runs of lines in ``text`` that occur before.

    Adds ``removed_lines``, sorted, counted from 1 (replacing a column of that
    name). A text with nothing removed is unchanged, NULL included. Rows equal in
    id and text count as one document. Of three or more empty lines in a row, the
    inner ones stay.
    """
    removed = (
        repeated_pairs(docs)
        .select("doc_id", "content", F.explode(F.array("line", F.col("line") + 1)).alias("line"))
        .groupBy("doc_id", "content")
        .agg(F.sort_array(F.collect_set("line")).alias("lines"))  # of one text
    )
    joined = _with_lines(docs.drop("removed_lines"), stored(removed, "removed-lines"), "left")
    text, lines = F.col("row")["text"], F.coalesce("lines", F.array().cast("array<int>"))

    def rest(all_lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(1), F.size(all_lines)), lines)
        return F.array_join(F.transform(kept, lambda k: F.get(all_lines, k - 1)), "\n")

    cleaned = F.when(F.size(lines) == 0, text).otherwise(_once(_lines(text), rest))
    return joined.select(F.col("row").withField("text", cleaned).alias("row"), lines.alias("removed_lines")).select("row.*", "removed_lines")


def repeated_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of lines that an earlier one has.

    Columns: ``doc_id``, ``text`` as cleaned, ``removed_lines`` and their number ``n_removed``.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return without_repeated_lines(docs).withColumn("n_removed", F.size("removed_lines"))
