"""Token ids of a corpus in ORC files, in ascending order of document.

Ids are plain integer columns, which ORC stores in run-length encoded stripes.
Each file holds a range of documents; its row indexes and Bloom filters on the
document id let a reader skip the stripes that lack the ids it asks for, and
several tasks can read the stripes of one file. A file counts tokens from its own
start, so all files are written at once; a reader adds the tokens of the files before.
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
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.session import fresh_dir

#: Words that a worker remembers the ids of, and the longest of them.
REMEMBERED, WORD_CHARS = 800_000, 40
#: Latin letters, perhaps after a line break, and marks: always pieces of their own (apostrophes may join letters).
PLAIN = re.compile(r"(\n?)([A-Za-zÀ-ÖØ-öø-ɏ]+)([!-&(-/:-@\[-`{-~]*)")
#: Tokens that a worker hands on at once; a longer document goes alone.
BATCH_TOKENS = 4_000_000


class WordEncoder:
    """Token ids of whole texts, as an array of 32-bit integers.

    A byte-level tokenizer begins a new piece at every space before a word, so it
    sees each word after a space once, until ``REMEMBERED`` are known. Texts that
    hold a special token, and all texts of other tokenizers, are encoded whole.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        self.special = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        self.long: list[str] = []
        sample = "It's a b,  c \n d\n\n e1 ... f"
        pieces = [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(sample)] if self.tokenizer.pre_tokenizer else []
        byte_level = ["It", "'s", "Ġa", "Ġb", ",", "Ġ", "Ġc", "ĠĊ", "Ġd", "ĊĊ", "Ġe", "1", "Ġ...", "Ġf"]
        self.by_word = pieces == byte_level and self.tokenizer.normalizer is None
        self.marks: dict[str, bytes] = {}
        self.line_break = self._encode("\n")
        self.letters = {}
        if self.by_word:
            # How the vocabulary writes the bytes of letters beyond ASCII.
            latin = "".join(map(chr, range(0xC0, 0x250)))
            written = "".join(piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(latin))
            self.letters = dict(zip(latin.encode(), written))

    def _encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        if not self.by_word or any(x in text for x in self.special):
            return self._encode(text)
        # A line break between two words is a piece of its own and goes with the second.
        words = text.replace("\n", " \n").split(" ")
        if not self._learn(words):
            # Other white space stays with the word before it, but for a last space.
            words = re.split(r" (?=\S)", text)
            self._learn(words)
        ids = self._encode(words[0]) + b"".join(map(self.known.__getitem__, words[1:]))
        while self.long:
            self.known.pop(self.long.pop(), None)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        return ids

    def _learn(self, words: list[str]) -> bool:
        """Know the ids of all words but the first, which no space precedes; false if white space parts them otherwise."""
        known, marked, merge, plain = self.known, self.marks, self.merge, PLAIN.fullmatch
        for word in set(words[1:]).difference(known):
            if len(word) > WORD_CHARS:
                self.long.append(word)
            if match := plain(word):
                before, letters, marks = match.groups()
                # Letters are one piece, so only the merges are left to do; the vocabulary writes a space as Ġ.
                key = before + letters
                if not marks or key not in known:
                    written = letters if letters.isascii() else letters.encode().decode("latin-1").translate(self.letters)
                    ids = array("I", [x.id for x in merge(written if before else f"Ġ{written}")]).tobytes()
                    known[key] = self.line_break + ids if before else ids
                if marks:
                    if len(key) > WORD_CHARS:
                        self.long.append(key)
                    tail = marked.get(marks) or self._encode(marks)
                    known[word] = known[key] + tail
                    if len(marks) <= 2:
                        marked[marks] = tail
            elif word and not word[0].isspace():
                known[word] = self._encode(f" {word}")
            elif word[:1] == "\n" and word[1:].lstrip()[:1] == word[1:2] != "":
                known[word] = self._encode(word)
            else:
                return False
        return True


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The worker's encoder, which keeps what it knows from task to task."""
    return WordEncoder(path)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Write the token ids of ``docs`` (``doc_id``, ``text``) as ORC files to the new folder ``path``.

    A document is its ids followed by ``end_id``; a NULL text is empty. Documents
    ascend by ``doc_id``, NULL first; rows that share an id stay apart and follow
    the hash of their text. Other columns are left out. ``tokenizer`` is the path of
    a ``tokenizers`` file on every worker.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer), array("I", [end_id]).tobytes()
        file, before = TaskContext.get().partitionId(), 0

        def batch_of(doc_ids: pa.Array, found: list[bytes]) -> pa.RecordBatch:
            nonlocal before
            ends = np.cumsum([0, *(len(x) // 4 for x in found)])
            tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
            columns = [doc_ids, pa.array(np.full(len(found), file, np.int32)), pa.array(before + ends[:-1]), pa.array(np.diff(ends)), tokens]
            before += int(ends[-1])
            return pa.RecordBatch.from_arrays(columns, ["doc_id", "file", "before", "n_tokens", "tokens"])

        for batch in batches:
            first, found, size = 0, [], 0
            for k, text in enumerate(batch["text"]):
                found.append(encode(text.as_py()) + end)
                size += len(found[-1]) // 4
                if size >= BATCH_TOKENS or k == batch.num_rows - 1:
                    yield batch_of(batch["doc_id"][first : k + 1], found)
                    first, found, size = k + 1, [], 0

    kind = docs.schema["doc_id"].dataType.simpleString()
    order = ["doc_id", F.xxhash64("text")]
    (
        docs.select("doc_id", "text")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(rows, f"doc_id {kind}, file int, before long, n_tokens long, tokens array<int>")
        .write.option("orc.bloom.filter.columns", "doc_id")
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents from the files in ``path``: ``doc_id``, ``start``, ``n_tokens`` and ``tokens``.

    ``start`` counts the tokens of all documents before, so a document is the same
    slice of the whole corpus however many files hold it. A filter on ``doc_id``
    reaches the files and skips the stripes that cannot match.
    """
    rows = spark.read.orc(path)
    # One row for each file, whatever their size.
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("all"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("all").over(earlier), F.lit(0)).alias("earlier"))
    return rows.join(F.broadcast(files), "file").select("doc_id", (F.col("earlier") + F.col("before")).alias("start"), "n_tokens", "tokens")


def ids_crc32(tokens: Column) -> Column:
    """Checksum of an array of token ids, as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("long")
    def of(lists: pa.Array) -> pa.Array:
        ids, ends = np.ascontiguousarray(lists.values, "<u4"), lists.offsets.to_numpy()
        return pa.array([crc32(ids[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())

    return of(tokens)


def token_files_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the tokens of all documents and read them back: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    By the 50,000-piece byte-level vocabulary in ``$TOKENIZER_DIR``.
    """
    path = fresh_dir(spark, "token-files")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", ids_crc32(F.col("tokens")).alias("ids_crc32"))
