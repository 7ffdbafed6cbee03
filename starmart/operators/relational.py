"""Projection, casting, lookup and union operators."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest lookup table that is broadcast to every task.  Master data (products,
# channels, resellers, cities) stays far below it at any scale; anything larger
# is joined by a shuffle, and the customer dimension is never broadcast.
BROADCAST_ROW_LIMIT = 200_000


def conform(df: DataFrame, mapping: Mapping[str, str | Column]) -> DataFrame:
    """Select and rename: ``{output name: source column or Column}``.

    Names with blanks or hyphens are taken literally.  A source may be used
    for several outputs.
    """
    cols = []
    for out, src in mapping.items():
        c = src if isinstance(src, Column) else F.col(f"`{src}`")
        cols.append(c.alias(out))
    return df.select(*cols)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the named columns, keeping the others and the column order.

    Under ANSI mode (Spark's default) a value that does not fit the new type
    fails the job instead of becoming null.
    """
    return df.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns])


def flatten_struct(df: DataFrame, struct: str, fields: Mapping[str, str], position: str | None = None) -> DataFrame:
    """Replace struct column ``struct`` by top-level columns ``{output: field}``.

    A null record gives nulls in every lifted column.  Only the listed fields
    are read from the files (nested column pruning).  The new columns take the
    struct's place unless ``position`` names the column they should follow.
    """
    lifted = [F.col(struct).getField(f).alias(out) for out, f in fields.items()]
    cols: list[Column] = []
    for c in df.columns:
        if c == struct:
            if position is None:
                cols.extend(lifted)
            continue
        cols.append(F.col(c))
        if position is not None and c == position:
            cols.extend(lifted)
    return df.select(*cols)


def timestamp_literal(loaded_at) -> Column:
    """A load time (datetime or text) as a timestamp in the session time zone."""
    text = loaded_at if isinstance(loaded_at, str) else loaded_at.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(text).cast("timestamp")


def stamp(df: DataFrame, loaded_at, column: str = "loaded_timestamp") -> DataFrame:
    """Append one load time, the same on every row of the load."""
    return df.withColumn(column, timestamp_literal(loaded_at))


def pad(df: DataFrame, schema: T.StructType, constants: Mapping[str, object] | None = None) -> DataFrame:
    """Line ``df`` up with ``schema``: missing columns become the given
    constants or typed nulls, and every column is cast to its type."""
    constants = dict(constants or {})
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name in constants:
            cols.append(F.lit(constants[f.name]).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  Past the bound the plain
    DataFrame is returned and the join shuffles (or AQE picks a strategy from
    runtime sizes).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def lookup(
    df: DataFrame,
    dim: DataFrame,
    left_on: str | Column,
    right_on: str,
    columns: Mapping[str, str],
    broadcast_limit: int | None = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Left outer equi-join that fetches ``{output: dimension column}``.

    A miss keeps the row with nulls, a null key never matches and a repeated
    dimension key multiplies rows.  The dimension is broadcast when it is
    provably small (``broadcast_limit`` rows); pass ``None`` for dimensions
    that grow with the data.
    """
    key = "__lookup_key"
    right = dim.select(F.col(right_on).alias(key), *[F.col(src).alias(out) for out, src in columns.items()])
    if broadcast_limit is not None:
        right = bounded_broadcast(right, broadcast_limit)
    left_col = F.col(left_on) if isinstance(left_on, str) else left_on
    return df.join(right, left_col == right[key], "left").drop(key)


def union_all(*dfs: DataFrame) -> DataFrame:
    """``UNION ALL`` by column name; every input must have the same columns."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def union_widening(schema: T.StructType, *dfs: DataFrame) -> DataFrame:
    """``UNION ALL`` of inputs cast to one schema, matched by column name."""
    return union_all(*[d.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]) for d in dfs])


def add_member(dim: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Append one literal row (such as a default member) to a dimension."""
    spark = dim.sparkSession
    row = spark.range(1).select(
        *[F.lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in dim.schema.fields]
    )
    return dim.unionByName(row)
