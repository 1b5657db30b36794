"""Packing tokenised documents into training sequences of one length.

Harmonic packing sorts pieces into classes by the share of a sequence that
they fill (1, 1/2, 1/4, ...) and puts a fixed number of pieces of one class
into each sequence, so no sequence depends on pieces of another class or on a
search for room. Documents are cut to sizes that fill such shares exactly:
whole sequences first, then the binary parts of the rest. What a class has
left over at the end makes shorter sequences, each of a power of two.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.llm.storage import stored

#: Words of small letters, with a form of their own for every accent.
SMALL = re.compile("[a-zß-öø-ÿ]+")
#: Chunks that a worker remembers the ids of, and the longest of them.
REMEMBERED, CHUNK_CHARS = 800_000, 40


class ChunkEncoder:
    """Token ids of whole texts, as little-endian unsigned 32-bit integers.

    Where the tokenizer ignores white space, it sees each distinct chunk
    between white space once, until ``REMEMBERED`` chunks are known. Where it
    also ignores case or splits off a final mark, so do the chunks.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        self.known: dict[str, bytes] = {}
        encode = self._encode
        self.apart = encode("a b, \n c") == b"".join(map(encode, ("a", "b,", "c")))
        self.caseless = encode("WORDS Ab") == encode("words ab")
        self.marks = tuple(x for x in ".," if encode(f"words{x}") == encode("words") + encode(x))
        latin = "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
        written = "".join(x for x, _ in ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(latin))
        self.latin = dict(zip(latin.encode(), written))
        #: Whether words of small letters are one piece each, so that only the merges are left to do.
        self.merges = self.apart and all(self._merged(x) == encode(x) for x in ("words", "wörtér", latin))
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None) or ""
        ids = self.tokenizer.get_vocab()
        #: Whether a token ends a word; all False for tokenizers that don't mark that.
        self.ends = np.zeros(max(ids.values()) + 1, bool)
        self.ends[[i for x, i in ids.items() if suffix and x.endswith(suffix)]] = True

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        if not self.apart:
            return self._encode(text)
        chunks = text.replace("\n", " ").replace("\r", " ").replace("\t", " ").split(" ")
        new = set(chunks).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = set(chunks)
        self._learn(new)
        ids = b"".join(map(self.known.__getitem__, chunks))
        for x in new:
            if len(x) > CHUNK_CHARS:
                del self.known[x]
        return ids

    def _learn(self, new: set[str]) -> None:
        whole = {x: self._parts(x) for x in new}
        words = list({w for parts in whole.values() for w in parts if w not in self.known})
        found = {w: self._merged(w) for w in words if SMALL.fullmatch(w)} if self.merges else {}
        letters = [w for w in words if w not in found and w.isalpha()]
        found |= zip(letters, self._words(letters))
        rest = [w for w in words if w not in found]
        found |= zip(rest, (np.array(x.ids, "<u4").tobytes() for x in self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)))
        self.known |= ((w, ids) for w, ids in found.items() if len(w) <= CHUNK_CHARS)
        self.known |= {x: b"".join(found[w] if w in found else self.known[w] for w in parts) for x, parts in whole.items()}

    def _parts(self, chunk: str) -> tuple[str, ...]:
        """The chunk in lower case and its final mark, where the tokenizer treats them so."""
        word = chunk.lower() if self.caseless and chunk.isascii() else chunk
        return (word[:-1], word[-1]) if word.endswith(self.marks) and word[:-1].isalpha() else (word,)

    def _merged(self, word: str) -> bytes:
        """Ids of a word of small letters by the tokenizer's merges alone."""
        letters = word if word.isascii() else word.encode().decode("latin-1").translate(self.latin)
        return array("I", [x.id for x in self.merge(letters)]).tobytes()

    def _words(self, words: list[str]) -> list[bytes]:
        """Ids of words of letters, found as one text and parted where words end; none where that doesn't work out."""
        if not words:
            return []
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        last = np.flatnonzero(self.ends[ids]) + 1
        if len(last) != len(words):
            return []
        data, at = ids.tobytes(), (4 * last).tolist()
        return [data[a:b] for a, b in zip([0, *at], at)]


@lru_cache(maxsize=2)
def encoder(path: str) -> ChunkEncoder:
    """The worker's encoder, which keeps what it knows from task to task."""
    return ChunkEncoder(path)


def cuts(tokens: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: whole sequences, then ever smaller powers of two."""
    pieces = [(at, capacity) for at in range(0, tokens - capacity + 1, capacity)]
    at = tokens - tokens % capacity
    for bit in range(capacity.bit_length() - 2, -1, -1):
        if tokens >> bit & 1:
            pieces.append((at, 1 << bit))
            at += 1 << bit
    return pieces


def pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """The pieces of every document, numbered (``nth``) among those of their length in their task (``task``)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        task, seen = TaskContext.get().partitionId(), dict.fromkeys((1 << b for b in range(capacity.bit_length())), 0)
        for batch in batches:
            source, rows = [], []
            for k, text in enumerate(batch["text"]):
                ids = memoryview(encode(text.as_py()) + end)
                for start, length in cuts(len(ids) // 4, capacity):
                    source.append(k)
                    rows.append((start, length, crc32(ids[4 * start : 4 * (start + length)]), len(ids) // 4, seen[length]))
                    seen[length] += 1
            columns = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(source, pa.int64())), *map(pa.array, columns), pa.array(np.full(len(rows), task))],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "nth", "task"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, nth long, task long"
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def pack(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 2048) -> DataFrame:
    """Place every token of ``docs`` (``doc_id``, ``text``) in one sequence of at most ``capacity``.

    A document is its token ids followed by ``end_id``; a NULL text is empty.
    One row for each piece: ``doc_id``, ``start`` (ids of its document before
    it), ``length``, ``ids_crc32`` (of its ids as little-endian unsigned 32-bit
    integers), ``doc_tokens``, ``sequence_id``, ``offset`` (tokens before it in
    the sequence). Sequences are full or, for the last of each piece length,
    filled to a power of two, so none needs padding. Rows with one id, or none,
    are documents of their own. ``tokenizer`` is the path of a ``tokenizers``
    file on every worker; ``capacity`` must be a power of two.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError(f"capacity must be a power of two, not {capacity}")
    cut = stored(pieces(docs, tokenizer, end_id, capacity), "pieces")
    counts = cut.groupBy("length", "task").agg(F.count(F.lit(1)).alias("own"))
    of_length = Window.partitionBy("length")
    before = counts.select(
        "length",
        "task",
        (F.sum("own").over(of_length.orderBy("task").rowsBetween(Window.unboundedPreceding, 0)) - F.col("own")).alias("before"),
        F.sum("own").over(of_length).alias("all"),
    )
    placed = (
        cut.join(before, ["length", "task"])
        .withColumn("n", F.col("before") + F.col("nth"))
        .withColumn("each", F.expr(f"{capacity} div length"))
        .withColumn("full", F.expr("all div each"))
        # The last pieces of a length, fewer than fill a sequence, go by the binary parts of their number.
        .withColumn("rest", F.expr("all % each"))
        .withColumn("k", F.expr("n - full * each"))
        .withColumn("part", F.expr("length(bin(k ^ rest)) - 1"))
    )
    in_full = F.col("k") < 0
    number = F.when(in_full, F.expr("n div each")).otherwise(F.col("full") + F.col("part"))
    nth = F.when(in_full, F.expr("n % each")).otherwise(F.expr("k - shiftleft(shiftright(rest, part + 1), part + 1)"))
    lengths = capacity.bit_length()
    return placed.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        (number * lengths + F.expr("length(bin(length)) - 1")).cast("long").alias("sequence_id"),
        (nth * F.col("length")).cast("long").alias("offset"),
    )


def packed_sequences_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens, by the word-level vocabulary in ``$TOKENIZER_DIR``; see :func:`pack`."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
