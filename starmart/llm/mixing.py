"""Mixing of sources to target weights on a low-discrepancy schedule.

Every source's documents are shuffled, laid end to end and cut into blocks of
equally many words.  The mix is a sequence of slots: multiples of the golden
ratio fall into the sources' cumulative weights, so any stretch of the mix
holds the sources in proportion, and a source's n-th slot takes its n-th block.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.rows import ROW_KEY, WORD, in_files, stored, with_row_key

BLOCK_WORDS = 1024
MOST_REPEATS = 2  # a source is read at most so often

#: Rows whose running sums one task forms, and slots ranked together.
SUMMED_AT_ONCE = 256
RANKED_AT_ONCE = 4096
CELLS = 1024  # of the unit interval, to look up sources by equality
GOLDEN = (Decimal(5).sqrt() - 1) / 2


def golden_point(i: Column) -> Column:
    """The fractional part of ``i`` times the golden ratio, exact to 1e-9 or
    better up to 10^12 slots."""
    far, step = i.cast("long") / 2**20, float(GOLDEN * 2**20 % 1)
    return (F.floor(far) * step + i % 2**20 * float(GOLDEN)) % 1.0


def source_targets(sized: DataFrame, weights: Sequence[float], share: float) -> DataFrame:
    """Words to take per source: ``share`` of all words dealt by weight.

    Weights go to the sources by name, null last, and repeat.  No target
    exceeds twice its source; what that leaves over goes to the others by
    weight.
    """
    every = Window.orderBy("limit_per_weight", "source_no").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before, after = every.rowsBetween(Window.unboundedPreceding, -1), every.rowsBetween(0, Window.unboundedFollowing)
    limit = F.col("source_size") * MOST_REPEATS
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") % len(weights) + 1).cast("int"))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_rows"))
    sources = sources.withColumn("source_no", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
    sources = sources.withColumn("weight", weight).withColumn("limit_per_weight", limit / F.col("weight"))
    # Sources are full in this order.  The rate at which the others are dealt
    # out is the largest that leaves its own source within the limit.
    rate = (F.sum("source_size").over(every) * share - F.coalesce(F.sum(limit).over(before), F.lit(0))) / F.sum("weight").over(after)
    sources = sources.withColumn("rate", F.when(rate <= F.col("limit_per_weight"), rate))
    target = F.least(limit.cast("double"), F.coalesce(F.max("rate").over(every), F.col("limit_per_weight")) * F.col("weight"))
    return sources.select("source", "source_no", "source_size", "n_rows", target.alias("target"))


def schedule(targets: DataFrame, block: int) -> DataFrame:
    """``place`` in the mix, ``source_no`` and ``block_no`` of every slot."""
    all_rows = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)
    needs = targets.select("source_no", F.ceil(F.round("target") / block).alias("need")).where("need > 0")
    needs = needs.withColumn("up_to", F.sum("need").over(all_rows))
    slots = needs.agg(F.coalesce(F.max("up_to"), F.lit(0))).first()[0]
    bounds = needs.select("*", ((F.col("up_to") - F.col("need")) / F.lit(slots or 1)).alias("low"), (F.col("up_to") / F.lit(slots or 1)).alias("high"))
    by_cell = bounds.select("*", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))).alias("cell"))

    points = targets.sparkSession.range(slots).select(F.col("id").alias("place"), golden_point(F.col("id")).alias("point"))
    dealt = points.withColumn("cell", F.floor(F.col("point") * CELLS)).join(by_cell, "cell").where("point >= low and point < high")
    dealt = dealt.select("place", "source_no", "need", F.floor(F.col("place") / RANKED_AT_ONCE).alias("stretch"))

    # A slot's rank is its rank in its stretch and what came before that.
    counts = dealt.groupBy("source_no", "stretch").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("before", F.sum("n").over(Window.partitionBy("source_no").orderBy("stretch")) - F.col("n"))
    rank = F.row_number().over(Window.partitionBy("source_no", "stretch").orderBy("place")) - 1
    ranked = dealt.withColumn("rank", rank).join(counts, ["source_no", "stretch"])
    ranked = ranked.select("place", "source_no", (F.col("before") + F.col("rank")).alias("block_no"), "need").where("block_no < need").drop("need")

    # Chance leaves a source a few slots short; those follow at the end.
    had = dealt.groupBy("source_no").agg(F.count(F.lit(1)).alias("had"))
    short = needs.join(had, "source_no", "left").withColumn("had", F.coalesce("had", F.lit(0))).where("had < need")
    late = short.select("source_no", F.explode(F.sequence("had", F.col("need") - 1)).alias("block_no"), (F.lit(slots) + F.col("up_to")).alias("base"))
    return ranked.unionByName(late.select((F.col("base") + F.col("block_no")).alias("place"), "source_no", "block_no"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, block: int = BLOCK_WORDS, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """(``sized``, ``pieces``) of a mix of ``share`` times all words.

    ``sized`` has one row per document: its row key, ``doc_id``, ``source_no``,
    ``size`` in words, ``source_size`` and the source's ``target``.
    ``pieces`` is the mix: ``place``, row key, ``first_word`` and ``words`` for
    each stretch of a document in a slot.

    The shuffle depends on ``seed``, ids and texts alone.  Null texts have no
    words and are never taken, documents without a source form one of their
    own, repeated rows are separate documents, and other columns play no part.
    """
    size = F.coalesce(F.regexp_count("doc.text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = stored(with_row_key(docs).select(*ROW_KEY, "doc.doc_id", "doc.source", size.alias("size"), F.xxhash64("doc.text").alias("content")), "sizes")
    targets = stored(source_targets(sized, weights, share), "targets")
    sized = sized.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source"))).drop("source")

    # Running sums in two steps, so that a large source has many tasks.
    drawn = sized.where("size > 0").withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "content"))
    drawn = drawn.withColumn("bucket", F.pmod("draw", F.ceil(F.col("n_rows") / SUMMED_AT_ONCE)))
    totals = drawn.groupBy("source_no", "bucket").agg(F.sum("size").alias("words"))
    totals = totals.withColumn("before", F.sum("words").over(Window.partitionBy("source_no").orderBy("bucket")) - F.col("words"))
    inside = F.sum("size").over(Window.partitionBy("source_no", "bucket").orderBy("draw", *ROW_KEY).rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    laid = drawn.withColumn("inside", inside).join(totals.drop("words"), ["source_no", "bucket"])

    # A source is laid out as often as it may be read; blocks run on over the seam.
    turns = laid.select("*", F.explode(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1))).alias("turn"))
    turns = turns.withColumn("start", F.col("turn") * F.col("source_size") + F.col("before") + F.col("inside")).where("start < round(target)")
    spans = turns.select("*", F.explode(F.sequence(F.floor(F.col("start") / block), F.floor((F.col("start") + F.col("size") - 1) / block))).alias("block_no"))
    first = F.greatest("start", F.col("block_no") * block)
    last = F.least(F.col("start") + F.col("size"), (F.col("block_no") + 1) * block, F.round("target").cast("long"))
    pieces = spans.join(schedule(targets, block), ["source_no", "block_no"]).where(last > first)
    return sized, pieces.select("place", *ROW_KEY, (first - F.col("start")).alias("first_word"), (last - first).alias("words"))


def words_taken(sized: DataFrame, pieces: DataFrame) -> DataFrame:
    """``sized`` with ``taken``: the words that the mix takes of each document."""
    taken = pieces.groupBy(*ROW_KEY).agg(F.sum("words").alias("taken"))
    return sized.join(taken, ROW_KEY, "left").withColumn("taken", F.coalesce("taken", F.lit(0)))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as often as the mix takes them, columns unchanged.

    Documents stay whole: each appears as often as its taken words, rounded,
    fill it, so at most one document a source is rounded.
    """
    docs = in_files(docs)
    taken = words_taken(*mix_sources(docs, **options))
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    chosen = taken.where("taken > 0").select(*ROW_KEY, times.alias("times")).where("times > 0")
    copies = with_row_key(docs).join(chosen, ROW_KEY)
    return copies.select("doc", F.explode(F.sequence(F.lit(1), "times"))).select("doc.*")
