"""Passwords, access keys and other secrets in texts.

Known forms are found by pattern. Secrets of unknown form are found by how new
they are: a string near a telling word is compressed by zstandard after its
surroundings, with a dictionary of identifiers that the corpus itself uses. A
name or a phrase costs few more bytes, since its parts were seen before; a
random string cannot be compressed and costs nearly what its characters carry.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from zstandard import DICT_TYPE_RAWCONTENT, ZstdCompressionDict, ZstdCompressor

#: Pattern of each kind in its order, and how long the group in it must be.
KINDS = {
    "assign": (
        re.compile(
            r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
        ),
        6,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    # Runs of hexadecimal digits of any length, of which short ones fail.
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}
TELLING = re.compile(r"passw|passphrase|pwd|secret|token|credential|bearer|authorization|private|key", re.I | re.A)
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=.~-]{16,}")
#: The short last line of a secret that is broken into lines.
LAST_LINE = re.compile(r"\r?\n[ \t]*([A-Za-z0-9+/_=.~-]{1,15})(?=[ \t]*(?:\r?\n|$))", re.A)
#: Characters after a telling word, and after a secret, in which a candidate may begin; characters around it that it is compared with.
REACH, NEXT, AROUND = 64, 16, 1024
#: Bytes that a character must add. Random letters and digits add 0.75, hexadecimal digits 0.5, words less.
NOVEL = 0.5
#: Names in the identifier dictionary.
NAMES = 2000

SPANS = "array<struct<kind: string, start: int, end: int>>"


def common_names(docs: DataFrame, text_col: str = "text", size: int = NAMES) -> list[str]:
    """The ``size`` names that most often stand before ``:`` or ``=`` in the texts, the commonest last."""
    names = F.regexp_extract_all(text_col, F.lit(r"""\b([A-Za-z_][A-Za-z0-9_]{3,39}+)["']?\x20*+[:=]"""), F.lit(1))
    counts = docs.select(F.explode(names).alias("name")).groupBy("name").count()
    return [r.name for r in counts.orderBy(F.desc("count"), "name").limit(size).collect()][::-1]


def known_secrets(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of the secrets of known form, leftmost first and without overlap within a kind."""
    return [
        (kind, *match.span())
        for kind, (pattern, least) in KINDS.items()
        for match in pattern.finditer(text)
        if match.end(1) - match.start(1) >= least
    ]


def novel_secrets(text: str, compressor: ZstdCompressor, taken: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Strings near a telling word that surroundings and dictionary don't explain, ``taken`` ones aside.

    What directly follows a secret is looked at too, since long ones are broken into lines.
    """
    found, at, match = [], 0, None
    for word in TELLING.finditer(text):
        at, reach, last = max(at, word.end()), word.end() + REACH, None
        while True:
            if match is None or match.start() < at:
                match = CANDIDATE.search(text, at)
            if match is None:
                return found
            start, end = match.span()
            if start > reach:
                break
            at = end
            if any(a < end and start < b for _, a, b in taken):
                reach = max(reach, end + NEXT)
                continue
            if match[0].isalpha():
                continue
            before, after = text[max(0, start - AROUND) : start], text[end : end + AROUND]
            size = [len(compressor.compress((after + before + x).encode("utf-8", "replace"))) for x in ("", match[0])]
            if size[1] - size[0] >= NOVEL * (end - start):
                found.append(("novel", start, end))
                reach = max(reach, end + NEXT)
                # Two lines of one length in a row are parts of one secret, and so is a shorter line after them.
                if last and last[1] - last[0] == end - start and text[last[1] : start].isspace() and (rest := LAST_LINE.match(text, end)):
                    found.append(("novel", *rest.span(1)))
                    at = rest.end(1)
                last = start, end
    return found


def secret_spans(text: Column, names: list[str]) -> Column:
    """All secrets in a text as structs of ``kind``, ``start`` and ``end`` (code points, end exclusive).

    Sorted by start, then kind: ``assign``, ``access``, ``hex`` and ``novel``.
    ``names`` is the identifier dictionary, the commonest last. NULL has none.
    """
    dictionary = " ".join(names).encode()
    order = [*KINDS, "novel"]

    @F.pandas_udf(SPANS)
    def find(texts: pd.Series) -> pd.Series:
        known = {"dict_data": ZstdCompressionDict(dictionary, DICT_TYPE_RAWCONTENT)} if len(dictionary) >= 8 else {}
        compressor = ZstdCompressor(level=3, write_content_size=False, **known)

        def of(text: str | None) -> list[tuple[str, int, int]]:
            if not text:
                return []
            spans = known_secrets(text)
            return sorted(spans + novel_secrets(text, compressor, spans), key=lambda x: (x[1], order.index(x[0])))

        return pd.Series([of(x) for x in texts], dtype=object)

    return find(text)


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs``, with ``secrets`` added or replaced; see :func:`secret_spans`."""
    return docs.withColumn("secrets", secret_spans(docs[text_col], common_names(docs, text_col)))


def secret_spans_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document.

    Columns: ``doc_id``; ``n_assign``, ``n_access`` and ``n_hex``, the secrets of
    each known kind; ``base_sha256``, of those as ``kind:start:end``, comma-joined;
    ``spans``, all secrets joined likewise, novel strings included.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs).select("doc_id", "secrets")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"] != "novel")
    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans")
    )
