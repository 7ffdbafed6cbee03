"""De-duplication operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column] = (),
) -> DataFrame:
    """Keep one row per key: the first by ``order_by``, ties broken by every
    remaining column so the survivor does not depend on partitioning.

    Spark plans the ``row_number() = 1`` filter as a group limit, which also
    trims rows before the shuffle.
    """
    rest = [F.col(c).asc_nulls_last() for c in df.columns if c not in keys]
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order_by, *rest)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def collapse_by_min(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """One row per key holding the smallest non-null value of each column,
    taken column by column (so a row may mix values of different inputs).

    Null keys form one group.  ``min`` aggregates partially before the
    shuffle, so a key holding many rows costs one row per task.
    """
    aggs = [F.min(c).alias(c) for c in columns]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    return df.groupBy(*keys).agg(*aggs)
