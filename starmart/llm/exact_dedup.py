"""Exact duplicates by progressive refinement, in DataFrame operations only.

Texts are compared by length, then by a hash of their beginning, and only
those still alike are hashed in full.  Which rows are alike reaches the second
scan as a bitmap of fixed size, so no text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.rows import ROW_KEY, SPACES, bitmap_of, flag_possible, in_files, keep_rows, stored, with_row_key

PREFIX = 64  # code points


def normalised(text):
    """What is compared: the text without ASCII white space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, "")


def exact_duplicates(docs: DataFrame, **carried) -> DataFrame:
    """One row per document: its row key, ``doc_id``, ``keep_id``,
    ``group_size``, ``kept``, and the ``carried`` expressions over ``same``,
    the normalised text.

    Of equal texts the longest original stays, then the smallest ``doc_id``
    (null last), then the row stored first, so exactly one of repeated rows
    stays.  Null texts count as empty.  Other columns play no part.
    """
    rows = with_row_key(docs).select(*ROW_KEY, "doc.doc_id", F.coalesce("doc.text", F.lit("")).alias("text"))
    sketch = rows.select(*ROW_KEY, "doc_id", F.length("text").alias("size"), normalised(F.col("text")).alias("same"))
    sketch = sketch.withColumns({"length": F.length("same"), "prefix": F.xxhash64(F.substring("same", 1, PREFIX))})

    by_length = sketch.groupBy("length", "prefix").agg(F.count(F.lit(1)).alias("n"))
    by_length = stored(by_length, "lengths")
    shared_length = by_length.groupBy("length").agg(F.sum("n").alias("rows")).where("rows > 1")
    alike = by_length.where("n > 1").join(shared_length, "length", "left_semi")

    second = flag_possible(sketch, bitmap_of(alike, "length", "prefix"), "length", "prefix")
    alone = F.concat_ws(" ", *ROW_KEY)  # no hash needed: no other text is like it
    hashed = second.select(
        *ROW_KEY, "doc_id", "size", F.when(F.col("possible"), F.sha2("same", 256)).otherwise(alone).alias("content"), *[e.alias(n) for n, e in carried.items()]
    )
    hashed = stored(hashed, "hashes")
    best = F.min(F.struct(-F.col("size"), F.col("doc_id").isNull(), "doc_id", *ROW_KEY)).alias("best")
    # Storing the groups lets Spark split one that holds much of the table.
    groups = stored(hashed.groupBy("content").agg(best, F.count(F.lit(1)).alias("group_size")), "groups")
    kept = (F.col("row_file") == F.col("best.row_file")) & (F.col("row_index") == F.col("best.row_index"))
    return hashed.join(groups, "content").select(*ROW_KEY, "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", kept.alias("kept"), *carried)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, columns unchanged."""
    docs = in_files(docs)
    return keep_rows(docs, exact_duplicates(docs).where("kept"))
