"""Training documents that contain passages of a benchmark.

Every Arrow batch of documents is a shard with an FM-index of its own: the
Burrows-Wheeler transform of its words in a wavelet matrix, which answers how
often a word occurs before a position. A benchmark phrase is searched backward,
one word at a time, all phrases at once; its occurrences are then located by
walking to the next sampled suffix position. Overlapping occurrences merge into
spans. Documents never move between workers.

Only runs of words that the benchmark also has, at least as long as its
shortest phrase, enter the index: no phrase can occur outside them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: UTF-8 bytes of a text to those of its words: digits, a-z and non-ASCII stay, A-Z become lower case, all else splits.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
#: A suffix position is kept for every so many words of a run.
SAMPLE = 16
#: Bytes of documents indexed together, and of benchmark texts sent to the workers in one block.
SHARD_BYTES, BLOCK_BYTES = 16 << 20, 16 << 20

FOUND = """n_words long, n_hit long, items array<string>, spans array<struct<start: int, end: int>>"""


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


class Phrases(NamedTuple):
    """Distinct phrases of a block of benchmark items, and the items that each comes from."""

    vocabulary: dict[bytes, int]  # words, numbered from 1
    by_length: dict[int, tuple[np.ndarray, np.ndarray]]  # phrases as rows of word numbers; their numbers
    items: list[list[str]]  # item ids of each phrase

    @classmethod
    def of(cls, items: list[tuple[str | None, str | None]], window: int) -> Phrases:
        vocabulary: dict[bytes, int] = {}
        found: dict[tuple[int, ...], dict[str, None]] = {}
        for item, text in items:
            ids = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in words_of(text)]
            for k in range(max(1, len(ids) - window + 1) if ids else 0):
                owners = found.setdefault(tuple(ids[k : k + window]), {})
                if item is not None:
                    owners[item] = None
        lengths: dict[int, list[int]] = {}
        for number, phrase in enumerate(found):
            lengths.setdefault(len(phrase), []).append(number)
        phrases = list(found)
        by_length = {n: (np.array([phrases[k] for k in own]), np.array(own)) for n, own in lengths.items()}
        return cls(vocabulary, by_length, [list(x) for x in found.values()])


class FMIndex:
    """Full-text index over a sequence of small positive integers, in which 0 separates runs."""

    def __init__(self, text: np.ndarray, symbols: int) -> None:
        suffixes = self._suffixes(text)
        before = text[suffixes - 1]
        # Positions just after a separator are sampled too, so that no walk has to cross one.
        sampled = (suffixes % SAMPLE == 0) | (before == 0)
        self.sampled, self.samples = self._counts(sampled), suffixes[sampled]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols + 1))])
        self.levels = []
        for bit in range(int(symbols).bit_length() - 1, -1, -1):
            ones = (before >> bit & 1).astype(bool)
            counts = self._counts(ones)
            self.levels.append((bit, counts, len(text) - counts[-1]))
            before = np.concatenate([before[~ones], before[ones]])

    @staticmethod
    def _counts(marks: np.ndarray) -> np.ndarray:
        """How many marks stand before each position."""
        return np.concatenate([[0], np.cumsum(marks, dtype=np.int32)])

    @staticmethod
    def _suffixes(text: np.ndarray) -> np.ndarray:
        """Suffix positions in order, by prefix doubling; each separator sorts by its place, below all words."""
        n, gaps = len(text), np.cumsum(text == 0)
        rank, step = np.where(text == 0, gaps - 1, text + gaps[-1]).astype(np.int64), 1
        while True:
            key = rank * (rank.max() + 2)
            key[: n - step] += rank[step:] + 1
            order = np.argsort(key, kind="stable")
            new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
            rank[order] = new
            if new[-1] == n - 1:
                return order
            step *= 2

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol stands before each row of the transform."""
        start = np.zeros_like(at)
        for bit, ones, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            at, start = (np.where(one, zeros + ones[x], x - ones[x]) for x in (at, start))
        return at - start

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrase (row of ``phrases``) and text position of every occurrence."""
        last = phrases[:, -1]
        low, high = self.first[last], self.first[last + 1]
        left = np.arange(len(phrases))
        for column in range(phrases.shape[1] - 2, -1, -1):
            some = high > low
            left, low, high = left[some], low[some], high[some]
            symbol = phrases[left, column]
            low, high = (self.first[symbol] + self.rank(symbol, x) for x in (low, high))
        count = high - low
        phrase = np.repeat(left, count)
        row = np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)
        return phrase, self._locate(row)

    def _locate(self, row: np.ndarray) -> np.ndarray:
        position, open_, steps = np.empty(len(row), np.int64), np.arange(len(row)), 0
        while len(row):
            at = self.sampled[row]
            known = self.sampled[row + 1] > at
            position[open_[known]] = self.samples[at[known]] + steps
            row, open_, steps = row[~known], open_[~known], steps + 1
            symbol = self._symbol(row)
            row = self.first[symbol] + self.rank(symbol, row)
        return position

    def _symbol(self, row: np.ndarray) -> np.ndarray:
        """The symbol of the transform at each row."""
        symbol = np.zeros(len(row), np.int64)
        for bit, ones, zeros in self.levels:
            one = ones[row + 1] > ones[row]
            symbol |= one.astype(np.int64) << bit
            row = np.where(one, zeros + ones[row], row - ones[row])
        return symbol


def _search(docs: list[list[bytes]], phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every occurrence, counted in words over all ``docs`` and a gap after each; its phrase."""
    none = np.empty(0, np.int64)
    if not phrases.by_length:
        return none, none, none
    number = phrases.vocabulary.get
    ids = np.fromiter((number(w, 0) for doc in docs for w in (*doc, None)), np.int64)
    # Where runs of known words begin and end, and which are long enough.
    edges = np.flatnonzero(np.diff(np.concatenate([[0], ids > 0, [0]])))
    begin, end = edges[::2], edges[1::2]
    long = end - begin >= min(phrases.by_length)
    begin, size = begin[long], (end - begin)[long] + 1  # a separator ends each run
    if not len(begin):
        return none, none, none
    text_at = np.arange(size.sum()) + np.repeat(begin - np.cumsum(size) + size, size)
    index = FMIndex(ids[text_at], len(phrases.vocabulary))
    starts, ends, which = [], [], []
    for length, (own, numbers) in phrases.by_length.items():
        phrase, position = index.find(own)
        starts.append(text_at[position])
        ends.append(text_at[position] + length)
        which.append(numbers[phrase])
    return np.concatenate(starts), np.concatenate(ends), np.concatenate(which)


def _shard(docs: list[list[bytes]], blocks: list[Broadcast[Phrases]]) -> Iterator[tuple]:
    bounds = np.cumsum([0] + [len(doc) + 1 for doc in docs])
    change = np.zeros(bounds[-1] + 1, np.int64)
    items: dict[int, set[str]] = {}
    for block in blocks:
        phrases = block.value
        start, end, phrase = _search(docs, phrases)
        np.add.at(change, start, 1)
        np.add.at(change, end, -1)
        doc = np.searchsorted(bounds, start, side="right") - 1
        for d, p in set(zip(doc.tolist(), phrase.tolist())):
            items.setdefault(d, set()).update(phrases.items[p])
    edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(change) > 0])))
    begin, end = edges[::2], edges[1::2]
    own = np.searchsorted(begin, bounds)
    for d, doc in enumerate(docs):
        spans = [(int(a - bounds[d]), int(b - bounds[d])) for a, b in zip(*(x[own[d] : own[d + 1]] for x in (begin, end)))]
        yield len(doc), sum(b - a for a, b in spans), sorted(items.get(d, ())), spans


def benchmark_blocks(benchmark: DataFrame, window: int = 10) -> list[Broadcast[Phrases]]:
    """The phrases of ``benchmark`` (``item_id``, ``text``) as broadcasts of bounded size."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = size // BLOCK_BYTES + 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(n))
    rows = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text", part.alias("part"))
    send = benchmark.sparkSession.sparkContext.broadcast
    return [send(Phrases.of([(r[0], r[1]) for r in rows.where(F.col("part") == k).collect()], window)) for k in range(n)]


def passages(text: Column, blocks: list[Broadcast[Phrases]]) -> Column:
    """Struct of what a text shares with the benchmark.

    ``n_words``; ``n_hit``, the words inside any occurrence of a phrase;
    ``items``, the sorted ids of the items with occurring phrases; ``spans``,
    the merged occurrences as ranges of word numbers, end exclusive.
    A NULL text has no words.
    """

    @F.pandas_udf(FOUND)
    def find(texts: pd.Series) -> pd.DataFrame:
        rows, docs, size = [], [], 0
        for text in texts:
            docs.append(words_of(text))
            size += len(text or "")
            if size > SHARD_BYTES:
                rows += _shard(docs, blocks)
                docs, size = [], 0
        rows += _shard(docs, blocks) if docs else []
        return pd.DataFrame(rows, columns=["n_words", "n_hit", "items", "spans"])

    return find(text)


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents that share no ``window`` consecutive words with a benchmark item; columns unchanged.

    An item of fewer words counts as a whole; one without words matches nothing.
    """
    return docs.where(passages(docs["text"], benchmark_blocks(benchmark, window))["n_hit"] == 0)


def benchmark_passages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document shares with the benchmark, in phrases of ten words.

    Columns: ``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256`` (of
    the item ids, sorted as strings and comma-joined), ``contaminated``, ``spans``.
    """
    blocks = benchmark_blocks(spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = docs.select("doc_id", passages(F.col("text"), blocks).alias("found")).select("doc_id", "found.*")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )
