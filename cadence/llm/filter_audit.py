"""What each text filter removes, for every order in which the filters may run.

Filters overlap: what one removes, another would have removed later. The audit
finds the failures of every document once, as bits, and counts documents by
combination of bits. Every order of filters then follows from these few counts.

A document repeats an earlier one if there *exists* a row with the same hash, the
same text and a smaller id: a left-semi join. Only texts whose hash occurs more
than once are moved for it, beside one original of each, and a text with very many
copies is dealt over several tasks.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.storage import stored

FILTERS = "ABCDE"
#: Copies of one text that a task compares.
COPIES_PER_TASK = 10_000


def failures(text: Column) -> list[Column]:
    """Filters A to D: too short, too repetitive, too many capitals, symbols of markup or code."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda x: x != "")
    n_words, different = F.size(words), F.size(F.array_distinct(words))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return [n_words < 200, 100 * different < 50 * n_words, 100 * capitals > 3 * F.length(text), text.rlike("[#$%&*|]")]


def repeated(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` (``doc_id``, ``hash``, ``text`` and others) that have the text of a smaller ``doc_id``."""
    groups = docs.groupBy("hash").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    groups = groups.withColumn("tasks", F.expr(f"cast(n div {COPIES_PER_TASK} + 1 as int)"))
    # Texts move once to meet the repeated hashes; few stay, and both sides of the next join read those.
    candidates = stored(docs.join(groups.hint("merge"), "hash"), "repeated-texts")
    later = candidates.where("doc_id > first_id").withColumn("task", F.expr("cast(pmod(xxhash64(doc_id), tasks) as int)"))
    first = candidates.where("doc_id = first_id").withColumn("task", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)))
    a, b = later.alias("a"), first.alias("b")
    same = "a.hash = b.hash AND a.task = b.task AND a.text = b.text AND b.doc_id < a.doc_id"
    return a.join(b, F.expr(same), "left_semi").select(*docs.columns)


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by ``part`` and combination of failures.

    ``docs`` has ``doc_id``, ``text`` and ``lang`` (the part), ``labels`` has
    ``doc_id``, ``quality`` and ``toxic``; other columns don't matter. NULL texts and
    parts are empty ones. A row without an id repeats nothing and has no label; rows
    that share an id count each. Columns: ``part``, ``failed`` (bit 0 for filter A, up
    to bit 4 for E), ``n``, ``n_good`` and ``n_toxic``.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.sha2(text, 256).alias("hash"), text.alias("text"), F.coalesce("lang", F.lit("")).alias("part"))
    bits = sum((F.when(fails, 1 << k).otherwise(0) for k, fails in enumerate(failures(F.col("text")))), F.lit(0))
    copies = repeated(rows).select("doc_id", "hash", "part").distinct()
    # Each filter's failures meet under the document's id.
    marks = rows.select("doc_id", "hash", "part", bits.alias("failed"), F.lit(1).alias("n")).unionByName(
        copies.withColumns({"failed": F.lit(16), "n": F.lit(0)})
    )
    found = marks.groupBy("doc_id", "hash", "part").agg(F.bit_or("failed").alias("failed"), F.sum("n").alias("n"))
    known = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max(F.expr("int(quality <=> 1)")).alias("good"), F.max(F.expr("int(toxic <=> 1)")).alias("toxic")
    )
    return found.join(known, "doc_id", "left").groupBy("part", "failed").agg(
        F.sum("n").alias("n"),
        F.coalesce(F.sum(F.expr("n * good")), F.lit(0)).alias("n_good"),
        F.coalesce(F.sum(F.expr("n * toxic")), F.lit(0)).alias("n_toxic"),
    )


def audit(counts: DataFrame) -> DataFrame:
    """The effect of every filter at every place of every order, from :func:`failure_counts`.

    One row for each ``part``, ``filter_order`` and ``step``: documents ``kept`` after
    the step and ``removed`` by it, those that fail its filter but went before
    (``redundant``), those that fail no other filter (``unique_fails``), removed ones of
    good quality and toxic ones, and ``shapley``, what the filter removes in all orders
    together: its fair share of all removals, times the number of orders.
    """
    steps = F.array(
        *(
            F.struct(
                F.lit("".join(order)).alias("filter_order"),
                F.lit(k + 1).alias("step"),
                F.lit(1 << FILTERS.index(order[k])).alias("own"),
                F.lit(sum(1 << FILTERS.index(x) for x in order[:k])).alias("before"),
            )
            for order in permutations(FILTERS)
            for k in range(len(FILTERS))
        )
    )
    n_orders = len(list(permutations(FILTERS)))
    fails, earlier = F.expr("failed & own != 0"), F.expr("failed & before != 0")

    def count(which: Column, n: str = "n") -> Column:
        return F.sum(F.when(which, F.col(n)).otherwise(0)).cast("long")

    # A document that fails k filters goes to each of them in one k-th of the orders.
    share = F.when(fails, F.col("n") * F.expr(f"{n_orders} div bit_count(failed)")).otherwise(0)
    return (
        counts.select("*", F.inline(steps))
        .groupBy("part", "filter_order", "step")
        .agg(
            count(~fails & ~earlier).alias("kept"),
            count(fails & ~earlier).alias("removed"),
            count(fails & earlier).alias("redundant"),
            count(F.expr("failed = own")).alias("unique_fails"),
            count(fails & ~earlier, "n_good").alias("good_lost"),
            count(fails & ~earlier, "n_toxic").alias("toxic_lost"),
            F.sum(share).cast("long").alias("shapley"),
        )
    )


def filter_audit_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit the five filters on all documents, by language; see :func:`audit`."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels"))
    return audit(failure_counts(docs, labels))


#: The same result stated in DuckDB SQL over the same tables: every document goes through every order.
FILTER_AUDIT_SQL = r"""
WITH t AS (
  SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
         list_filter(regexp_split_to_array(coalesce(text, ''), '[\x20\x09-\x0D]+'), lambda x: x != '') AS words
  FROM documents
),
f AS (
  SELECT part, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic,
         [len(words) < 200, 100 * len(list_distinct(words)) < 50 * len(words),
          100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 3 * length(text),
          regexp_matches(text, '[#$%&*|]'), doc_id > min(doc_id) OVER (PARTITION BY text)] AS fails
  FROM t LEFT JOIN labels USING (doc_id)
),
x AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
orders AS (
  SELECT a.x || b.x || c.x || d.x || e.x AS filter_order FROM x a, x b, x c, x d, x e
  WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
),
run AS (
  SELECT part, good, toxic, filter_order, [fails[ascii(filter_order[k]) - 64] FOR k IN range(1, 6)] AS fails FROM f, orders
),
steps AS (
  SELECT *, fails[step] AS fail, list_contains(fails[1:step - 1], true) AS gone, len(list_filter(fails, lambda x: x)) AS n
  FROM run, (SELECT unnest(range(1, 6))::INT AS step)
),
counted AS (
  SELECT part, filter_order, step, count(*) FILTER (NOT fail AND NOT gone) AS kept, count(*) FILTER (fail AND NOT gone) AS removed,
         count(*) FILTER (fail AND gone) AS redundant, count(*) FILTER (fail AND n = 1) AS unique_fails,
         count(*) FILTER (fail AND NOT gone AND good) AS good_lost, count(*) FILTER (fail AND NOT gone AND toxic) AS toxic_lost
  FROM steps GROUP BY part, filter_order, step
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley FROM counted
"""
