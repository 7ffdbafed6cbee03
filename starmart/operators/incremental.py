"""Incremental loads: high-water marks, keyed upserts and schema drift."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.relational import timestamp_literal
from starmart.sources.store import stored

DRIFT_SCHEMA = "column_name string, change string, target_type string, batch_type string"


class SchemaDriftError(ValueError):
    """An incremental batch adds, drops or retypes a column of its target."""

    def __init__(self, table: str, differences: list[tuple]):
        self.differences = differences
        super().__init__(f"schema of {table} changed: {differences}")


def high_watermark(df: DataFrame | None, ts: str = "loaded_timestamp"):
    """The newest ``ts`` of a table, or None for an absent or empty table.

    One value reaches the driver; the maximum aggregates partially.
    """
    if df is None:
        return None
    return df.agg(F.max(ts)).first()[0]


def newer_than(source: DataFrame, watermark, ts: str = "loaded_timestamp") -> DataFrame:
    """Rows of ``source`` stamped strictly after ``watermark``.

    A null watermark (first load, empty or absent target) keeps every row.
    The watermark is a literal, so the filter reaches the Parquet scan.
    """
    if watermark is None:
        return source
    return source.where(F.col(ts) > timestamp_literal(watermark))


def keys_of(batch: DataFrame, keys: Sequence[str], broadcast_limit: int = 1_000_000) -> DataFrame:
    """The distinct keys of ``batch`` without nulls, for a semi or anti join.

    They are broadcast when the batch has few rows; otherwise the join
    shuffles both sides on the key.
    """
    found = batch.select(*keys).dropna().distinct()
    # Bound the batch by its rows, which stops reading early, rather than by
    # its distinct keys, which would aggregate a large batch just to learn
    # that it is large.
    return F.broadcast(found) if batch.limit(broadcast_limit + 1).count() <= broadcast_limit else found


def without_keys(target: DataFrame, batch_keys: DataFrame, keys: Sequence[str], broadcast_limit: int = 1_000_000) -> tuple[DataFrame, bool]:
    """The rows of ``target`` whose key is not in ``batch_keys``, and whether
    they stay in the tasks that read them.

    A batch that replaces most of a large target leaves few keys.  They are
    found by shuffling keys alone and then broadcast, so that whole rows are
    shuffled only if both the replaced and the remaining keys are many.
    """
    keys = list(keys)
    if batch_keys.limit(broadcast_limit + 1).count() <= broadcast_limit:
        return target.join(F.broadcast(batch_keys), keys, "left_anti").select(*target.columns), True
    # Stored, since finding them again would shuffle all keys again.
    left = stored(target.select(*keys).join(batch_keys, keys, "left_anti").distinct().limit(broadcast_limit + 1), "remaining-keys")
    if left.count() > broadcast_limit:
        return target.join(batch_keys, keys, "left_anti").select(*target.columns), False
    left = F.broadcast(left.select(*[F.col(k).alias(f"__{k}") for k in keys]))
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys])
    return target.join(left, same, "left_semi"), True


def upsert_by_key(
    target: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    broadcast_limit: int = 1_000_000,
) -> DataFrame:
    """Delete target rows whose key occurs in ``batch``, then insert all of it.

    The batch is not de-duplicated, a null key never matches, and the result
    has the target's column order.  On a missing target the batch is the
    result.
    """
    keys = list(keys)
    if target is None:
        return batch
    batch = batch.select(*target.columns)
    batch_keys = keys_of(batch, keys, broadcast_limit)
    kept = target.join(batch_keys, keys, "left_anti").select(*target.columns)
    return kept.unionByName(batch)


def schema_diff(target: T.StructType, batch: T.StructType) -> list[tuple]:
    """Columns added, removed or retyped between two schemas.

    Names compare exactly; order and nullability are ignored.  Types are
    reported as Spark type names.
    """
    t = {f.name: f.dataType for f in target.fields}
    b = {f.name: f.dataType for f in batch.fields}
    out = []
    for name, dt in b.items():
        if name not in t:
            out.append((name, "added", None, dt.simpleString()))
    for name, dt in t.items():
        if name not in b:
            out.append((name, "removed", dt.simpleString(), None))
        elif _plain(b[name]) != _plain(dt):
            out.append((name, "retyped", dt.simpleString(), b[name].simpleString()))
    return sorted(out)


def schema_diff_frame(spark: SparkSession, target: T.StructType, batch: T.StructType) -> DataFrame:
    """``schema_diff`` as a DataFrame of (column_name, change, target_type, batch_type)."""
    return spark.createDataFrame(schema_diff(target, batch), DRIFT_SCHEMA)


def guard_schema(table: str, target: DataFrame | None, batch: DataFrame) -> None:
    """Fail an incremental load whose batch changes the stored table's columns."""
    if target is None:
        return
    diff = schema_diff(target.schema, batch.schema)
    if diff:
        raise SchemaDriftError(table, diff)


def _plain(t: T.DataType) -> T.DataType:
    if isinstance(t, T.StructType):
        return T.StructType([T.StructField(f.name, _plain(f.dataType), True) for f in t.fields])
    return t
