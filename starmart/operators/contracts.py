"""Table contracts: declared columns and types, and primary keys.

Parquet cannot declare constraints, so they are checked here before a table
is published.  Nothing is cast silently: a table either matches its contract
exactly (nullability aside) or is refused.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROBLEM_SCHEMA = "column_name string, problem string, expected_type string, actual_type string"


class ContractError(ValueError):
    """A table does not match its declared contract."""


class PrimaryKeyError(ValueError):
    """A table's declared key is null or repeated."""


_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
    "decimal(18,3)": T.DecimalType(18, 3),
}


def parse_contract(text: str) -> T.StructType:
    """A contract from ``"name type, name type, ..."`` text, using the type
    names Spark prints (int, bigint, double, string, date, timestamp, ...)."""
    fields = []
    for part in text.split(", "):
        name, type_name = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[type_name.strip()], True))
    return T.StructType(fields)


def contract_problems(actual: T.StructType, contract: T.StructType) -> list[tuple]:
    """Every mismatch: ('missing' | 'extra' | 'type', expected, actual type)."""
    got = {f.name: f.dataType for f in actual.fields}
    want = {f.name: f.dataType for f in contract.fields}
    out = []
    for name, dt in want.items():
        if name not in got:
            out.append((name, "missing", dt.simpleString(), None))
        elif got[name] != dt:
            out.append((name, "type", dt.simpleString(), got[name].simpleString()))
    for name, dt in got.items():
        if name not in want:
            out.append((name, "extra", None, dt.simpleString()))
    return sorted(out)


def contract_problems_frame(spark: SparkSession, actual: T.StructType, contract: T.StructType) -> DataFrame:
    return spark.createDataFrame(contract_problems(actual, contract), PROBLEM_SCHEMA)


def enforce_contract(df: DataFrame, contract: T.StructType, table: str = "table") -> DataFrame:
    """``df`` in contract column order, or ContractError listing every mismatch."""
    problems = contract_problems(df.schema, contract)
    if problems:
        raise ContractError(f"{table} breaks its contract: {problems}")
    return df.select(*contract.fieldNames())


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that are null or occur more than once, with their row counts.

    Columns: the key columns and ``rows``.  The count aggregates partially, so
    a hot key costs one row per task before the shuffle.
    """
    keys = list(keys)
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where((F.col("rows") > 1) | any_null)


def require_primary_key(df: DataFrame, keys: Sequence[str], table: str = "table") -> None:
    """Raise PrimaryKeyError if any key is null or repeated.

    Keys are compared by short hashes first, and in full only if two agree.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    hashed = df.select(F.when(~any_null, F.xxhash64(*keys)).alias("hash")).groupBy("hash").agg(F.count(F.lit(1)).alias("rows"))
    if hashed.where("rows > 1 or hash is null").isEmpty():
        return
    bad = key_violations(df, keys).limit(5).collect()
    if bad:
        raise PrimaryKeyError(f"{table}: null or repeated {list(keys)}: {[r.asDict() for r in bad]}")
