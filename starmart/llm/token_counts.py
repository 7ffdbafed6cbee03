"""Token counts with a digest cache.

Counts are stored by a digest of the normalised text and of the tokenizer
file.  A run joins its texts with the stored counts, encodes each distinct
missing text once, and appends those counts for later runs.
"""

from __future__ import annotations

import hashlib
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.rows import ROW_KEY, SPACES, TEXTS_AT_ONCE, stored, with_package, with_row_key
from starmart.llm.vocabulary import text_tokens
from starmart.sources.fs import FileSystem

CACHE = "tokenizer string, digest binary, n_tokens long"


def tokenizer_version(path: str) -> str:
    """Digest of the tokenizer file: another file never shares its counts."""
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()[:32]


def content_digest(text, drops_spaces: bool):
    """Digest of what decides a count: all of the text, or, for a tokenizer
    that drops white space, the text with each gap made one space."""
    return F.unhex(F.sha2(F.trim(F.regexp_replace(text, SPACES, " ")) if drops_spaces else text, 256))


def _encode(path: str):
    def work(batches):
        tokens = text_tokens(path)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                counts = [len(tokens(t)) // 4 for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(counts, pa.int64())], names=["digest", "n_tokens"])

    return work


def count_tokens(docs: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``.

    ``tokenizer`` is a tokenizer file and ``cache`` the folder of stored
    counts, to which this call adds a folder of its own, so runs may overlap.  A null text counts as empty, repeated
    rows are counted each but encoded once, and other columns of ``docs`` play
    no part.
    """
    spark = docs.sparkSession
    version = tokenizer_version(tokenizer)
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    rows = with_row_key(docs)
    digest = content_digest(text, text_tokens(tokenizer).drops_spaces)
    seen = stored(rows.select(*ROW_KEY, F.col("doc.doc_id").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), digest.alias("digest")), "digests")

    FileSystem(spark).mkdirs(cache)
    counts = lambda: spark.read.schema(CACHE).option("recursiveFileLookup", True).parquet(cache).where(F.col("tokenizer") == version)
    known = counts().select("digest")

    # One row stands for all copies of a text, so a hot text moves once.
    first = F.min(F.struct(*ROW_KEY)).alias("first")
    missing = seen.groupBy("digest").agg(first).join(known, "digest", "left_anti").select("digest", "first.*")
    texts = rows.select(*ROW_KEY, text.alias("text")).join(missing.hint("shuffle_hash"), ROW_KEY).select("digest", "text")
    counted = with_package(texts).mapInArrow(_encode(tokenizer), "digest binary, n_tokens long")
    counted.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.parquet(f"{cache}/{uuid.uuid4().hex}")

    # Runs that overlapped may both have stored a text: their counts agree.
    # Storing them first lets Spark split a text that many rows share.
    counted = stored(counts().groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")).join(seen.select("digest"), "digest", "left_semi"), "counts")
    return seen.join(counted, "digest").select("doc_id", "n_bytes", "n_tokens")
