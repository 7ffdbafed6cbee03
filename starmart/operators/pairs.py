"""Which items occur together in the same groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def common_groups(rows: DataFrame, group: str, item: str, tile: int = 256) -> DataFrame:
    """(item, other, groups) for every two items that share a group.

    ``rows`` holds each (group, item) once.  Both directions are returned.  A
    group with many items is cut into tiles, and each two tiles meet under a
    key of their own, so no task pairs more than two tiles of one group.
    Counts combine in each task before they are shuffled.
    """
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    rows = rows.join(sizes, group).withColumn("tiles", F.ceil(F.col("n") / tile).cast("int"))
    own = F.pmod(F.xxhash64(item), F.col("tiles")).cast("int")
    met = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: F.struct(F.least(t, own).alias("low"), F.greatest(t, own).alias("high")))
    placed = rows.select(group, item, own.alias("tile"), F.inline(met))
    others = placed.select(group, "low", "high", F.col(item).alias("other"), F.col("tile").alias("other_tile"))
    # Two items of one tile meet under several keys but count under their own.
    once = (F.col("low") == F.col("high")) | (F.col("tile") != F.col("other_tile"))
    pairs = placed.join(others, [group, "low", "high"]).where((F.col(item) < F.col("other")) & once)
    counted = pairs.groupBy(item, "other").agg(F.count(F.lit(1)).alias("groups"))
    return counted.select(F.inline(F.array(F.struct(item, "other", "groups"), F.struct(F.col("other").alias(item), F.col(item).alias("other"), "groups"))))
