import os
import random

import pytest

from cadence.llm import languages


def test_documents_without_their_declared_language(spark):
    """The text alone tells the language of documents that say nothing or the wrong thing about it."""
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet").select("doc_id", "text", "lang", "source")
    truth = {r.doc_id: r.lang for r in docs.collect()}
    hidden = docs.selectExpr("doc_id", "text", "source", "CASE doc_id % 5 WHEN 0 THEN NULL WHEN 1 THEN 'de' ELSE lang END AS lang")
    got = languages.identify(hidden).collect()
    assert len(got) == len(truth)
    asked = [r for r in got if r.doc_id % 5 < 2 and len(r.text) > 100]
    assert sum(r.identified.language == truth[r.doc_id] for r in asked) / len(asked) > 0.98
    assert all(r.identified.language != "und" for r in got)


def test_query_keeps_clean_documents(spark):
    rows = languages.document_languages_query(spark, f"{os.environ['TEST_DATA_DIR']}/odd").collect()
    assert sum(r.kept for r in rows) >= 0.95 * len(rows)
    assert all(0 < r.confidence <= 1.000001 for r in rows)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    words = {"en": "the and of with from have this that water house", "de": "der und die nicht auch eine haus wasser über schon"}
    rows = [(k, " ".join(rng.choices(words[x].split(), k=12)), x, f"https://www.{x}.example/{k}") for k, x in enumerate(["en", "de"] * 100)]
    noise = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(400))
    odd = [None, "", "12 !!", noise, "the water", "und auch " * 30_000]
    rows += [(1000 + k, t, None, None) for k, t in enumerate(odd)] + [(None, "the house", "EN-us", "x.uk"), (None, "the house", "xx", ":/?")]
    return spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, source string, host int")


def test_odd_rows(docs):
    got = languages.identify(docs).collect()
    assert len(got) == docs.count()
    found = {r.doc_id: r.identified.language for r in got}
    assert [found[1000 + k] for k in range(6)] == ["und", "und", "und", "und", "en", "de"]
    assert found[None] == "en"
    kept = languages.in_a_language(docs)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 4


def test_rare_languages_are_known_and_unknown_ones_stay(spark):
    rng = random.Random(5)
    words = {
        "en": "the and of with from have this that water house",
        "pl": "się nie jest przez który także został wszystkie może już",
        "fi": "että hän mutta kuin myös ovat joka sitten kaikki vielä",
    }

    def text(x):
        return " ".join(rng.choices(words[x].split(), k=60))

    rows = [(k, text("en"), "en") for k in range(5000)] + [(5000 + k, text("pl"), "pl") for k in range(12)]
    rows += [(6000, text("pl"), None), (6001, text("fi"), "fi"), (6002, text("fi"), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "'https://x.example/' AS source")
    found = {r.doc_id: r.identified.language for r in languages.identify(docs).where("doc_id >= 5000").collect()}
    assert found == {5000 + k: "pl" for k in range(12)} | {6000: "pl", 6001: "fi", 6002: "mis"}
    assert languages.in_a_language(docs).count() == len(rows)


def test_tables_without_languages(docs):
    assert languages.identify(docs.where("false")).count() == 0
    silent = docs.where("lang IS NULL")
    assert {r.identified for r in languages.identify(silent).collect()} == {None}
    assert languages.in_a_language(silent).count() == silent.count()


def test_rare_hosts_lean_on_their_domain(spark):
    rows = [("a.x.org", "de")] * 50 + [("b.x.org", "en")] + [("c.y.org", "en")] * 50
    priors = languages.host_priors(spark.createDataFrame(rows, "host string, declared string"), ["de", "en"])
    share = {r.host: r.usual[0] for r in priors.collect()}
    assert share["a.x.org"] > share["b.x.org"] > 0.5 > share["c.y.org"]


def test_documents_keep_their_columns(spark):
    rows = [(k, "the and of to in that it was", "en", "a.example", k) for k in range(30)] + [(30, "12 34", "en", None, 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, identified int")
    kept = languages.in_a_language(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == rows[:30]
