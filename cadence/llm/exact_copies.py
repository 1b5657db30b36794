"""Documents whose texts are equal but for the case of A-Z, by sorting contents.

Spark samples the heads of the normalised texts for splitters (with a hash of the
text, for the many that begin alike), range-partitions by them and sorts each
partition outside memory, so equal texts stand next to each other; the window
over them compares neighbours in full. A text that holds a large
share of all rows would fill one partition, so such texts are counted by
digest first, where copies combine before they move, and are not sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A text is sorted unless it holds this share of the rows, so at most so many texts are not.
HEAVY_SHARE = 1000
#: Characters of a text that splitters hold; the sample of them goes through the driver.
HEAD = 32
#: Fewer copies than this are sorted at any table size.
HEAVY_ROWS = 500


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case and all else unchanged; NULL becomes empty."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "min") -> DataFrame:
    """All rows and columns of ``docs``, with ``copies`` added.

    ``copies`` has ``keep_id`` (the id that stays of the row's group of equal
    texts: the smallest or, with ``keep="max"``, the largest), ``group_size``,
    ``kept`` (true for exactly one row of a group) and ``text_sha256`` (of the
    normalised text in UTF-8, lower-case hex). NULL texts equal empty ones.
    NULL ids stay only where a group has no other; of rows with equal text and
    id, any one stays. An existing column ``copies`` is replaced.
    """
    best = F.max if keep == "max" else F.min
    # The row travels as one struct, so its columns cannot clash with those added here.
    rows = docs.select(
        F.struct(*(docs[c] for c in docs.columns if c != "copies")).alias("row"),
        docs[id_col].alias("id"),
        F.sha2(normalised(docs[text_col]), 256).alias("digest"),
    )
    counts = rows.groupBy("digest").agg(best("id").alias("keep_id"), F.count(F.lit(1)).alias("size"))
    # At most HEAVY_SHARE rows, whatever the table's size.
    heavy = F.broadcast(counts.where(F.col("size") > max(HEAVY_ROWS, docs.count() // HEAVY_SHARE)))

    group = Window.partitionBy("head", "hash", "text")
    ranked = group.orderBy(F.col("id").desc_nulls_last() if keep == "max" else F.col("id").asc_nulls_last())
    light_rows = (
        rows.join(heavy, "digest", "left_anti")
        .withColumn("text", normalised(F.col("row")[text_col]))
        .withColumn("head", F.left("text", F.lit(HEAD)))
        .withColumn("hash", F.xxhash64("text"))
        .repartitionByRange("head", "hash")
        .withColumn("kept", F.row_number().over(ranked) == 1)
        .withColumn("keep_id", F.first("id").over(ranked))
        .withColumn("size", F.count(F.lit(1)).over(group))
    )
    same_id = Window.partitionBy("digest", "id").orderBy("digest")
    heavy_rows = rows.join(heavy, "digest").withColumn(
        "kept", (F.row_number().over(same_id) == 1) & F.col("id").eqNullSafe(F.col("keep_id"))
    )
    copies = F.struct("keep_id", F.col("size").alias("group_size"), "kept", F.col("digest").alias("text_sha256"))
    return light_rows.select("row.*", copies.alias("copies")).unionAll(heavy_rows.select("row.*", copies.alias("copies")))


def without_copies(docs: DataFrame, keep: str = "min") -> DataFrame:
    """Keep one document of each group of equal texts, its columns unchanged; see :func:`mark_copies`."""
    # A column of that name steps aside under one longer than any.
    rows = docs.withColumnRenamed("copies", "copies" + "_" * max(map(len, docs.columns)))
    return mark_copies(rows, keep=keep).where("copies.kept").select(*rows.columns).toDF(*docs.columns)


def exact_copies_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the copy with the largest id, which stays.

    Columns: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return mark_copies(docs, keep="max").select("doc_id", "copies.*")


#: The same result stated in DuckDB SQL over the same table.
EXACT_COPIES_SQL = """
WITH t AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS norm
  FROM documents
)
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       row_number() OVER (PARTITION BY norm ORDER BY doc_id DESC) = 1 AS kept, sha256(norm) AS text_sha256
FROM t WINDOW w AS (PARTITION BY norm)
"""
