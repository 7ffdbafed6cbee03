"""One query per corpus operator, over the documents table of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import archives, bpe, exact_dedup, fill_in_middle, language, licenses, mixing, ngram_join, packing, quality_rules, secrets, token_counts, whitening
from starmart.llm.rows import folder, stored
from starmart.llm.vocabulary import tokenizer_path

TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 2048
PAGE_FIELD, PAGE_DATE = "X-Page-Id", "20240102030405"
SEQUENCE = 4096


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def mixed_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of 1.5 times the corpus takes of every document."""
    taken = mixing.words_taken(*mixing.mix_sources(documents(spark, source_dir)))
    return taken.select("doc_id", "size", "source_size", "target", "taken")


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets per document: counts of the plain kinds and all spans."""
    found = secrets.scan_secrets(documents(spark, source_dir))
    plain = secrets.KINDS[:3]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.filter("secrets", lambda s: s["kind"] == kind)
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in plain]
    base = F.filter("secrets", lambda s: s["kind"].isin(*plain))
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def token_totals(spark: SparkSession, source_dir: str, cache: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the limit.

    ``cache`` is a lasting folder of counts: texts that an earlier run counted
    there are not encoded again.  Without one, all distinct texts are encoded.
    """
    counted = token_counts.count_tokens(documents(spark, source_dir), tokenizer_path(TOKENIZER), cache or folder(spark, "token-counts"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every piece of every document stands in sequences of 4096 tokens."""
    return packing.pack_documents(documents(spark, source_dir), tokenizer_path(TOKENIZER), SEQUENCE)


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which document stands for each one's group of equal texts."""
    digest = F.sha2("same", 256)
    return exact_dedup.exact_duplicates(documents(spark, source_dir), text_sha256=digest).drop("row_file", "row_index")


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    judged = quality_rules.judge(quality_rules.measure(documents(spark, source_dir), "text", "doc_id"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed")


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Components of documents that share 85% of their four-word shingles."""
    found = ngram_join.similar_documents(documents(spark, source_dir), width=4, least="0.85")
    return found.select("doc_id", "n_shingles", "component_id", "links")


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page written to legacy archives, converted to WARC and read back."""
    old, new = folder(spark, "arc"), folder(spark, "warc")
    archives.write_arc_archives(spark.read.parquet(f"{source_dir}/pages.parquet"), old, PAGE_FIELD, PAGE_DATE)
    archives.convert_archives(spark, old, new, PAGE_FIELD).write.format("noop").mode("overwrite").save()
    number = lambda column: F.col(column).cast("long")
    return archives.read_archives(spark, new, PAGE_FIELD).select(
        number("document").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), number("refers_to").alias("refers_to"), "url"
    )


def languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of them."""
    docs = documents(spark, source_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language.fit(docs.where(~held_out).select("lang", "text"))
    found = language.identify(docs.select(F.struct("doc_id", held_out.alias("held_out")).alias("doc_id"), "text"), model)
    return found.select("doc_id.*", "lang_pred", "score")


def license_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """License phrases and notices of every document.

    The score is 1 for a document with a phrase or an unchanged notice and
    falls with the share of changed letters of its best notice.
    """
    found = licenses.scan_licenses(documents(spark, source_dir))
    starts = F.transform("phrases", lambda p: p["first_word"])
    names = lambda spans: F.transform(spans, lambda s: s["label"])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    best = F.array_max(F.transform("notices", lambda n: 1 - n["changes"] / n["letters"]))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(names("phrases")).alias("base_labels"),
        joined(F.concat(names("phrases"), names("notices"))).alias("labels"),
        F.when(F.size("phrases") > 0, F.lit(1.0)).otherwise(F.coalesce(best, F.lit(0.0))).alias("score"),
    )


def middles_filled_in(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill-in-the-middle form of every document, and digests of its new text
    and of the original text restored from that."""
    made = fill_in_middle.fill_in_middle(documents(spark, source_dir))
    back = fill_in_middle.restored(F.col("output"), F.col("form"))
    digests = [F.sha2("output", 256).alias("output_sha256"), F.sha2(back, 256).alias("restored_sha256")]
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding along the eight directions of most variance, each
    scaled to variance one."""
    vectors = stored(whitening.whole_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet")), "vectors")
    model = whitening.fit(vectors)
    made = stored(whitening.whiten(vectors, model), "whitened")
    shares = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    parts = made.select("vec_id", F.col("deviation").cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return parts.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(whitening.identity_error(made)).alias("identity_error"),
    )


def byte_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and digest of every document's byte-level tokens, and the digest
    of the text decoded from them."""
    encoded = bpe.encode_texts(documents(spark, source_dir), tokenizer_path(BYTE_TOKENIZER))
    digests = [F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")]
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), *digests)
