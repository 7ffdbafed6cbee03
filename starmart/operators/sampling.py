"""Exact stratified sampling without replacement.

Every stratum of ``n`` rows contributes exactly ``ceil(n / one_in)`` rows,
drawn uniformly: each row gets a pseudo-random 63-bit draw from a seed and a
stable row identity, and the rows with the smallest draws in their stratum
are kept.  No task ever sorts a whole stratum:

1. rows are counted per stratum (partial aggregation);
2. only rows whose draw falls below a per-stratum cut, set a few standard
   deviations above the expected k-th smallest draw, become candidates
   (about ``n / one_in`` rows) and are checkpointed;
3. candidates are counted in draw buckets of bounded size, a running sum
   over the small (stratum, bucket) table finds the bucket holding the k-th
   draw, and only that bucket is ranked row by row.

A stratum that by chance has too few candidates is retried with every row as
a candidate, so the result is always exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.relational import bounded_broadcast

FULL = float(2**63)
MASK = 0x7FFFFFFFFFFFFFFF


def row_identity(df: DataFrame) -> list[Column]:
    """A stable identity for rows read straight from Parquet files: the file
    and the row's position in it.  Identical rows stay distinct."""
    return [F.col("_metadata.file_path"), F.col("_metadata.row_index")]


def _renamed(df: DataFrame, strata: Sequence[str]) -> DataFrame:
    """``df`` with its stratum columns renamed, so joins back to the rows are
    never ambiguous."""
    return df.select(*[F.col(c).alias(f"__s{strata.index(c)}") if c in strata else F.col(c) for c in df.columns])


def _join_strata(rows: DataFrame, info: DataFrame, strata: Sequence[str], how: str = "inner") -> DataFrame:
    """Join per-stratum ``info`` (stratum columns renamed) onto ``rows``,
    treating null stratum values as equal; ``info`` is broadcast when small."""
    info = bounded_broadcast(info, 1_000_000)
    cond = reduce(lambda x, y: x & y, [rows[c].eqNullSafe(info[f"__s{i}"]) for i, c in enumerate(strata)])
    extra = [c for c in info.columns if not c.startswith("__s")]
    return rows.join(info, cond, how).select(*[rows[c] for c in rows.columns], *[info[c] for c in extra])


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    one_in: int = 100,
    seed: int = 0,
    identity: Sequence[Column] | None = None,
    bucket_rows: int = 50_000,
) -> DataFrame:
    """``ceil(n / one_in)`` rows of each stratum of ``df`` (nulls are values).

    ``identity`` defaults to the file position of each row, which requires
    ``df`` to be a direct Parquet read; pass key columns otherwise.  The same
    seed on the same stored data draws the same rows.
    """
    strata = list(strata)
    ident = list(identity) if identity is not None else row_identity(df)
    draw = F.xxhash64(F.lit(seed), *ident).bitwiseAND(F.lit(MASK))
    tie = F.xxhash64(F.lit(seed + 1), *ident)
    keyed = df.select(*[F.col(c) for c in df.columns], draw.alias("__u"), tie.alias("__t"))

    counts = keyed.groupBy(*strata).agg(F.count(F.lit(1)).alias("__n"))
    k = F.floor((F.col("__n") + one_in - 1) / one_in)
    counts = counts.withColumn("__k", k).withColumn(
        "__cut", F.least(F.lit(FULL), (F.col("__k") + F.sqrt(F.col("__k")) * 6 + 16) / F.col("__n") * F.lit(FULL))
    )
    counts = counts.checkpoint()

    for _attempt in range(2):
        info = _renamed(counts, strata).select(*[f"__s{i}" for i in range(len(strata))], "__k", "__cut")
        joined = _join_strata(keyed, info, strata)
        cand = joined.where(F.col("__u").cast("double") < F.col("__cut"))
        # Buckets of about ``bucket_rows`` expected candidates each.
        buckets = F.greatest(F.lit(1.0), F.ceil(F.col("__k") * 1.2 / bucket_rows))
        cand = cand.withColumn(
            "__b", F.least(buckets - 1, F.floor(F.col("__u").cast("double") / F.col("__cut") * buckets)).cast("long")
        ).checkpoint()
        per_bucket = cand.groupBy(*strata, "__b").agg(F.count(F.lit(1)).alias("__m"), F.first("__k").alias("__k"))
        w = Window.partitionBy(*strata).orderBy("__b").rowsBetween(Window.unboundedPreceding, 0)
        per_bucket = per_bucket.withColumn("__cum", F.sum("__m").over(w))
        totals = per_bucket.groupBy(*strata).agg(F.max("__cum").alias("__have"), F.first("__k").alias("__k"))
        short = totals.where(F.col("__have") < F.col("__k")).limit(1).count() > 0
        if not short:
            break
        # Rare: give short strata every row as a candidate and draw again.
        short_keys = totals.where(F.col("__have") < F.col("__k")).select(*strata).withColumn("__short", F.lit(True))
        counts = (
            _join_strata(counts, _renamed(short_keys, strata), strata, "left")
            .withColumn("__cut", F.when(F.col("__short"), F.lit(FULL)).otherwise(F.col("__cut")))
            .drop("__short")
            .checkpoint()
        )

    boundary = per_bucket.where((F.col("__cum") >= F.col("__k")) & (F.col("__cum") - F.col("__m") < F.col("__k")))
    boundary = boundary.select(
        *strata, F.col("__b").alias("__bstar"), (F.col("__k") - (F.col("__cum") - F.col("__m"))).alias("__need")
    )
    marked = _join_strata(cand, _renamed(boundary, strata), strata)
    below = marked.where(F.col("__b") < F.col("__bstar"))
    edge = marked.where(F.col("__b") == F.col("__bstar"))
    rank = Window.partitionBy(*strata, "__b").orderBy("__u", "__t")
    edge = edge.withColumn("__r", F.row_number().over(rank)).where(F.col("__r") <= F.col("__need")).drop("__r")
    picked = below.unionByName(edge)
    return picked.select(*df.columns)
