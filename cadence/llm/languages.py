"""The language of documents, from all that is known about each.

Bayes' rule joins four kinds of evidence: how likely each language makes the
text (by letter trigrams), the language that the markup declares, the country
suffix of the address, and what is usual on its host. A host seen rarely leans
on its domain, and a domain on the whole corpus. Text that no known language
explains better than chance is in another one if its trigrams recur as they do in
any language. Otherwise it has language ``und`` and can be left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.storage import stored

#: Text in no language, and in one that is neither known nor declared (as in ISO 639-2).
UNKNOWN, OTHER = "und", "mis"
#: Trigrams are hashed to so many buckets; neighbours overlap, so each counts for less than a whole observation.
BUCKETS, TRIGRAM_WEIGHT = 1 << 13, 0.25
#: Documents of each language that the trigram model is fitted on, about; number that makes a declared language known.
EXAMPLES, LEAST_EXAMPLES = 5_000, 10
#: Primary subtags of language tags, without those that name no single language.
CODE = r"^(?!(?:und|mis|mul|zxx)$)[a-z]{2,8}$"
#: Times that trigrams of a text in any language recur more often than by chance, at least.
RECURRENCE = 3.0
#: How often a declared language or a country suffix is right; how often a text is in no language.
DECLARED_RIGHT, SUFFIX_RIGHT, NONE_SHARE = 0.9, 0.7, 1e-4
#: Documents that a domain or the corpus weighs in the prior of a host or domain.
PARENT_WEIGHT = 20.0
#: Languages of country suffixes.
SUFFIXES = {"at": "de", "de": "de", "es": "es", "fr": "fr", "ie": "en", "it": "it", "mx": "es", "nl": "nl", "pt": "pt", "uk": "en", "us": "en"}
#: Letters of a text's UTF-8 bytes in lower case, all else as space.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


class Model(NamedTuple):
    """Known languages and, with a last row for ``und``, the log probability of each trigram bucket."""

    languages: list[str]
    trigrams: np.ndarray


def trigrams(text: bytes | None) -> np.ndarray:
    """Buckets of the letter trigrams of a text in UTF-8; a word's edge counts as a letter, longer gaps are skipped."""
    b = np.frombuffer(b" %b " % (text or b"").translate(LETTERS), np.uint8).astype(np.uint32)
    one, two, three = b[:-2], b[1:-1], b[2:]
    some = (two != 32) | ((one != 32) & (three != 32))
    return ((one * 961 + two * 31 + three) * 0x9E37 >> 5)[some] % BUCKETS


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, declared in zip(batch["text"].cast(pa.binary()), batch["declared"]):
            own = counts.setdefault(declared.as_py(), np.zeros(BUCKETS, np.int64))
            own += np.bincount(trigrams(text.as_py()), minlength=BUCKETS)
    for language, own in counts.items():
        used = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(used), pa.string()), pa.array(used), pa.array(own[used])], ["declared", "bucket", "n"]
        )


def fit(docs: DataFrame, examples: int = EXAMPLES) -> Model:
    """Trigram model of the languages that ``docs`` (``text``, ``declared``) declares.

    A language is known if at least ``LEAST_EXAMPLES`` rows declare it, however many
    declare others. Learns from about ``examples`` rows of each, chosen by a hash of the text.
    """
    declared = docs.where(F.col("declared").rlike(CODE)).groupBy("declared").count()
    sizes = {r.declared: r["count"] for r in declared.where(F.col("count") >= LEAST_EXAMPLES).orderBy("declared").collect()}
    languages = list(sizes)
    counts = np.full((len(languages) + 1, BUCKETS), 0.5)
    if languages:
        share = F.element_at(F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, examples * 1_000_000 // n))), F.col("declared"))
        chosen = docs.where(F.col("declared").isin(languages)).where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share)
        counted = chosen.select("text", "declared").mapInArrow(_counted, "declared string, bucket long, n long")
        place = F.array_position(F.lit(languages), F.col("declared")) - 1
        rows = counted.groupBy(place.alias("language"), "bucket").agg(F.sum("n").alias("n")).toArrow()
        counts[rows["language"].to_numpy(), rows["bucket"].to_numpy()] += rows["n"].to_numpy()
    return Model(languages, np.log(counts / counts.sum(axis=1, keepdims=True)))


def recurrence(counts: np.ndarray) -> float:
    """How many times more often than by chance two trigrams of a text are equal; infinite for texts too short to tell."""
    n = int(counts.sum())
    chance = n * (n - 1) / BUCKETS
    return float(counts @ (counts - 1)) / chance if chance >= 2 else float("inf")


def text_evidence(text: Column, model: Model) -> Column:
    """Log likelihood of a text in each language of the model and in none, then its :func:`recurrence`."""

    @F.arrow_udf("array<double>")
    def of(texts: pa.Array) -> pa.Array:
        by_bucket = np.ascontiguousarray(model.trigrams.T)
        sums = np.empty((len(texts), by_bucket.shape[1] + 1))
        # One text at a time leaves the Arrow batch, as bytes, so the worker holds no second copy of it.
        for row, text in zip(sums, texts.cast(pa.binary())):
            counts = np.bincount(trigrams(text.as_py()), minlength=BUCKETS)
            row[:-1], row[-1] = TRIGRAM_WEIGHT * (counts @ by_bucket), recurrence(counts)
        return pa.ListArray.from_arrays(np.arange(0, sums.size + 1, sums.shape[1], dtype=np.int32), sums.ravel())

    return of(text)


def host_priors(docs: DataFrame, languages: list[str]) -> DataFrame:
    """Share of each language by ``host``, smoothed by its domain's and that by the corpus's: ``host``, ``usual``."""
    counts = [F.count(F.when(F.col("declared") == x, 1)).cast("double").alias(f"n{k}") for k, x in enumerate(languages)]
    hosts = docs.groupBy("host").agg(*counts)
    names = [f"n{k}" for k in range(len(languages))]
    whole = hosts.agg(*(F.sum(n) for n in names)).first() or []
    corpus = F.array(*(F.lit(((x or 0) + 1.0) / (sum(y or 0 for y in whole) + len(names))) for x in whole))

    def smoothed(own: Column, parent: Column) -> Column:
        total = F.aggregate(own, F.lit(0.0), lambda a, x: a + x) + PARENT_WEIGHT
        return F.zip_with(own, parent, lambda n, p: (n + p * PARENT_WEIGHT) / total)

    domain = F.substring_index("host", ".", -2).alias("domain")
    domains = hosts.groupBy(domain).agg(*(F.sum(n).alias(n) for n in names))
    domains = domains.select("domain", smoothed(F.array(*names), corpus).alias("parent"))
    return hosts.select("host", domain, F.array(*names).alias("own")).join(domains, "domain").select(
        "host", smoothed(F.col("own"), F.col("parent")).alias("usual")
    )


def identify(docs: DataFrame, text: str = "text", declared: str = "lang", address: str = "source") -> DataFrame:
    """All rows and columns of ``docs``, with ``identified`` added or replaced.

    It has ``language`` (``und`` for none) and ``confidence``, its probability. A
    text in none of the known languages has the one declared or else ``mis``, and
    as confidence the probability that it is in none of the known.
    ``declared`` names the column with the language that the markup states;
    ``address`` that with a URL, host or other name of the source. Either may be
    NULL, which says nothing. A text without letters, NULL included, is ``und``.
    Where no language is declared often enough to be known, both are NULL.
    """
    host = F.lower(F.regexp_extract(F.coalesce(address, F.lit("")), r"^(?:[a-zA-Z][\w+.-]*://)?([^/?#:]*)", 1))
    stated = F.lower(F.substring_index(declared, "-", 1))
    known = docs.select(docs[text].alias("text"), stated.alias("declared"), host.alias("host"))
    model = fit(known)
    names = model.languages
    rows = docs.select(
        F.struct(*(docs[c] for c in docs.columns if c != "identified")).alias("row"), stated.alias("declared"), host.alias("host")
    )
    if not names:
        nothing = F.lit(None).cast("struct<language: string, confidence: double>")
        return rows.select("row.*", nothing.alias("identified"))
    # Written first, so that Spark knows its size and sends it to all workers only if it is small.
    priors = stored(host_priors(known, names), "host-priors")

    def says(value: Column, right: float, language: Column) -> Column:
        """Log likelihood of a statement about the language, where one of the known is stated."""
        wrong = (1 - right) / max(1, len(names) - 1)
        return F.when(value.isin(names), F.log(F.when(value == language, right).otherwise(max(wrong, 1e-3)))).otherwise(0.0)

    suffix = F.element_at(F.create_map(*(F.lit(x) for pair in SUFFIXES.items() for x in pair)), F.substring_index("host", ".", -1))
    prior = F.zip_with(
        "usual", F.lit(names), lambda p, x: F.log(p) + says(F.col("declared"), DECLARED_RIGHT, x) + says(suffix, SUFFIX_RIGHT, x)
    )
    joined = rows.join(priors, "host").select("row", "declared", F.concat(prior, F.array(F.lit(float(np.log(NONE_SHARE))))).alias("prior"))
    evidence = joined.withColumn("text", text_evidence(F.col("row")[text], model))
    sums = F.zip_with("prior", F.slice("text", 1, len(names) + 1), lambda a, b: a + b)
    total = evidence.select("row", "declared", sums.alias("sums"), F.element_at("text", -1).alias("recurrence"))
    best = F.array_max("sums")
    found = F.element_at(F.lit([*names, UNKNOWN]), F.array_position("sums", best).cast("int"))
    unlisted = F.when(F.col("declared").rlike(CODE) & ~F.col("declared").isin(names), F.col("declared")).otherwise(OTHER)
    found = F.when((found == UNKNOWN) & (F.col("recurrence") >= RECURRENCE), unlisted).otherwise(found)
    others = F.aggregate("sums", F.lit(0.0), lambda a, x: a + F.exp(x - best))
    letters = F.coalesce(F.col("row")[text], F.lit("")).rlike(r"\p{L}")
    identified = F.struct(
        F.when(letters, found).otherwise(UNKNOWN).alias("language"), F.when(letters, 1 / others).otherwise(1.0).alias("confidence")
    )
    return total.select("row.*", identified.alias("identified"))


def in_a_language(docs: DataFrame) -> DataFrame:
    """The documents (``text``, ``lang``, ``source``) whose text is in some language; columns unchanged.

    All stay where no language is known.
    """
    # A column of the name that is added steps aside under one longer than any.
    rows = docs.withColumnRenamed("identified", "identified" + "_" * max(map(len, docs.columns)))
    return identify(rows).where(~F.col("identified")["language"].eqNullSafe(UNKNOWN)).select(*rows.columns).toDF(*docs.columns)


def document_languages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document.

    Columns: ``doc_id``, ``declared``, ``language``, ``confidence`` and ``kept``,
    false where the text is in no language.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    return identify(docs).select(
        "doc_id", F.col("lang").alias("declared"), "identified.*", (~F.col("identified")["language"].eqNullSafe(UNKNOWN)).alias("kept")
    )
