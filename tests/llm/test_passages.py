import random

import pytest

from cadence.llm import passages


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)

    def text(n):
        return " ".join(f"w{rng.randrange(3000)}" for _ in range(n))

    shared = {k: text(51 + k) for k in range(20)}
    rows = []
    for k, passage in shared.items():
        for copy in range(2 + k % 3):
            rows.append((10 * k + copy, f"{text(rng.randrange(90))} {passage.upper() if copy else passage}\n{text(rng.randrange(90))}"))
    clean = [(1000 + k, f"{text(100)} one short line that many have {text(100)}") for k in range(30)]
    return rows, clean


def test_every_shared_run_of_51_words_is_found(spark, rows):
    shared, clean = rows
    odd = [(2000, None), (2001, ""), (2002, "few words"), (2003, "few words"), (3000, "same " * 30_000), (3000, "same " * 30_000)]
    docs = spark.createDataFrame([(*r, 1) for r in shared + clean + odd], "doc_id long, text string, start int")
    assert {r.doc_id for r in passages.shared_passages(docs).collect()} == {i for i, _ in shared}
    got = passages.shared_passages(docs, bands=0).collect()  # equal words only
    assert {r.doc_id for r in got} == {i for i, _ in shared}
    assert all(r.component_id == r.doc_id // 10 * 10 and r.removed == (r.doc_id % 10 > 0) for r in got)
    texts = dict(shared)
    for r in got:
        words = texts[r.doc_id].lower().split()[r.start : r.end]
        assert " ".join(words) in " ".join(texts[r.component_id].lower().split())
    assert passages.shared_passages(docs.where("false")).count() == 0


def test_shared_runs_are_reported_in_full(spark):
    rng = random.Random(7)

    def text(n):
        return " ".join(f"w{rng.randrange(100_000)}" for _ in range(n))

    rows, want = [], set()
    for k in range(60):
        run, n = text(31 + 3 * k), 31 + 3 * k
        for copy in range(2):
            before = rng.randrange(80)
            rows.append((2 * k + copy, f"{text(before)} {run} {text(50)}"))
            want.add((2 * k + copy, before, before + n, 2 * k, copy == 1))
    assert set(map(tuple, passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect())) == want


def test_near_passages_are_verified(spark):
    rng = random.Random(4)
    words = [f"w{rng.randrange(3000)}" for _ in range(60)]
    edited = [x if k % 19 else "edited" for k, x in enumerate(words)]
    other = words[:5] + [f"v{k}" for k in range(55)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited)), (3, " ".join(other))], "doc_id long, text string")
    got = {r.doc_id for r in passages.shared_passages(docs, bands=8, similarity=0.6).collect()}
    assert got == {1, 2}


def _jaccard(a, b):
    a, b = ({tuple(x.split()[k : k + 5]) for k in range(len(x.split()) - 4)} for x in (a, b))
    return len(a & b) / len(a | b)


def test_near_copies_of_lines_are_found(spark):
    rng = random.Random(11)
    lines, pairs = [], []
    for k in range(400):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.randrange(60, 200))]
        edited = list(words)
        for _ in range(len(words) // 60):
            edited[rng.randrange(len(words))] = "edited"
        pairs.append((" ".join(words), " ".join(edited)))
    rows = [(2 * k + side, f"title {k}{side}\n{pair[side]}\nend") for k, pair in enumerate(pairs) for side in (0, 1)]
    got = {r.doc_id: r for r in passages.near_lines(_texts(spark, rows), 8, 0.8).collect()}
    near = {2 * k + 1 for k, pair in enumerate(pairs) if _jaccard(*pair) >= 0.8}
    assert len(near) > 200
    assert set(got) <= near  # verified exactly
    assert len(got) >= 0.95 * len(near)
    assert all(r.first.doc_id == i - 1 and r.start == 2 == r.first_start for i, r in got.items())


def _texts(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return docs.selectExpr("doc_id", "text", "xxhash64(doc_id, text) document")


def test_lines_of_one_band_are_clustered_as_by_all_pairs(spark, monkeypatch):
    """Each line is like the next few only, so no chosen line reaches all others."""
    monkeypatch.setattr(passages, "BLOCK", 16)
    sets = [(k, [7], list(range(4 * k, 4 * k + 40))) for k in range(50)] + [(100 + k, [7], [1000 * k + x for x in range(1, 9)]) for k in range(1, 9)]
    lines = spark.createDataFrame(sets, "line long, bands array<long>, shingles array<int>")
    got = {r.node: r.root for r in passages.line_clusters(lines, 0.8).collect()}
    assert got == dict.fromkeys(range(50), 0)
    assert passages.line_clusters(lines, 0.9).count() == 0


def test_only_later_places_are_removed(spark):
    """A document with a copy, that shares one run with an earlier one, keeps the rest."""
    rng = random.Random(5)
    run, rest, other = (" ".join(f"w{rng.randrange(9000)}" for _ in range(n)) for n in (40, 60, 50))
    docs = spark.createDataFrame([(1, f"{other} {run}"), (2, f"{run} {rest}"), (3, f"{run} {rest}")], "doc_id long, text string")
    got = {(r.doc_id, r.start, r.end, r.component_id) for r in passages.shared_passages(docs).where("removed").collect()}
    assert got == {(2, 0, 40, 1), (3, 0, 100, 2)}
