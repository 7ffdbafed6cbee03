"""The corpus pipeline: from raw documents to packed training sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.llm import exact_dedup, mixing, ngram_join, packing, quality_rules
from starmart.llm.queries import SEQUENCE, TOKENIZER
from starmart.llm.rows import stored
from starmart.llm.vocabulary import tokenizer_path


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that fail a quality rule."""
    return quality_rules.keep_good(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return ngram_join.drop_similar(docs, width=5, least="0.8")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until sources have their target weights."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document, tokenised, in sequences of 4096 tokens."""
    return packing.pack_documents(docs, tokenizer_path(TOKENIZER), SEQUENCE)


STAGES = [("quality rules", quality), ("exact copies", exact_copies), ("near copies", near_copies), ("source mix", mix), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``.

    Each stage's result is stored in the cluster's shared folder and read
    again, so a lost executor costs one stage's tasks at most.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
