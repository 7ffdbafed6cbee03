"""Nearest names by edit distance, without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def near_names(names: DataFrame, known: DataFrame, most: int = 4) -> DataFrame:
    """(name, known, distance) for all pairs at most ``most`` edits apart.

    Both inputs have one column of distinct names: ``name`` and ``known``.  A
    known name is cut into ``most + 1`` parts.  That many edits leave one part
    whole and shift it by no more than ``most`` letters, so names that share
    no part at about its place are never compared.
    """
    parts, long = most + 1, F.length("known")
    start = lambda i, length: F.floor(i * length / parts).cast("int")
    cut = lambda text, i, length, shift: F.substring(text, start(i, length) + 1 + shift, start(i + 1, length) - start(i, length))
    numbers = F.sequence(F.lit(0), F.lit(parts - 1))
    seeds = known.select("known", long.alias("size"), F.explode(numbers).alias("part"))
    seeds = seeds.withColumn("seed", cut(F.col("known"), F.col("part"), F.col("size"), F.lit(0)))
    around = F.sequence(F.lit(-most), F.lit(most))
    places = names.select("name", F.explode(around).alias("longer")).select("name", (F.length("name") + F.col("longer")).alias("size")).where("size >= 0")
    places = places.select("*", F.explode(numbers).alias("part")).select("*", F.explode(around).alias("shift"))
    places = places.where(start(F.col("part"), F.col("size")) + F.col("shift") >= 0)
    places = places.withColumn("seed", cut(F.col("name"), F.col("part"), F.col("size"), F.col("shift"))).drop("shift").distinct()
    found = places.join(seeds, ["size", "part", "seed"]).select("name", "known").distinct()
    return found.withColumn("distance", F.levenshtein("name", "known", most)).where("distance >= 0")
