"""Source files of the mart.

Every source is one Parquet dataset named ``<root>/<name>.parquet``.  Reads
check the file's own schema against the expected one by column name and type
(nullability ignored) instead of imposing a schema: an imposed schema would
silently fill a missing column with nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DoubleType()
I = T.IntegerType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CUSTOMER_RECORD = _schema(
    ("firstname", S), ("lastname", S), ("email", S), ("phone", S),
    ("address", S), ("city", S), ("country", S), ("postal", S),
)

# Expected schema of each source, as the feeds deliver them.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "direct_sales": _schema(
        ("transaction_id", L), ("customer_id", L), ("product_id", S), ("amount", D),
        ("qty", L), ("channel_id", L), ("bought_date", S),
    ),
    "customers": _schema(
        ("customer_id", L), ("first_name", S), ("last_name", S), ("email", S),
        ("phone_number", S), ("address", S), ("city", S), ("country", S), ("postal_code", S),
    ),
    "reseller_flat_sales": _schema(
        ("product_name", S), ("quantity", L), ("total_amount", D), ("sales_channel", S),
        ("customer_first_name", S), ("customer_last_name", S), ("customer_email", S),
        ("customer_phone", S), ("customer_address", S), ("customer_city", S),
        ("customer_country", S), ("customer_postal_code", S), ("series_city", S),
        ("created_date", S), ("reseller_id", L), ("transaction_id", L),
    ),
    "reseller_nested_sales": _schema(
        ("sale_date", S), ("reseller_id", L), ("product_name", S), ("qty", L),
        ("total_amount", D), ("sales_channel", S), ("customer", CUSTOMER_RECORD),
        ("date_created", S), ("series_city", S), ("created_date", S), ("transaction_id", L),
    ),
    "products": _schema(("name", S), ("city", S), ("price", D), ("product_id", S)),
    "resellers": _schema(("reseller_id", L), ("reseller_name", S), ("commission_pct", D)),
    "channels": _schema(("channel_name", S), ("channel_id", L)),
    "geography": _schema(("id", I), ("cityname", S), ("countryname", S), ("regionname", S)),
}

SALES_SOURCES = ("direct_sales", "reseller_flat_sales", "reseller_nested_sales")

# When the rows of each sales source arrived: one log per source.
ARRIVAL_LOGS = {"direct_sales": "direct_arrivals", "reseller_flat_sales": "flat_feed_arrivals", "reseller_nested_sales": "nested_feed_arrivals"}


class SourceSchemaError(ValueError):
    """A source file does not have the expected columns and types."""


def _strip_nullability(t: T.DataType) -> T.DataType:
    if isinstance(t, T.StructType):
        return T.StructType([T.StructField(f.name, _strip_nullability(f.dataType), True) for f in t.fields])
    if isinstance(t, T.ArrayType):
        return T.ArrayType(_strip_nullability(t.elementType), True)
    if isinstance(t, T.MapType):
        return T.MapType(_strip_nullability(t.keyType), _strip_nullability(t.valueType), True)
    return t


def schema_mismatches(actual: T.StructType, expected: T.StructType) -> list[str]:
    """Human-readable differences between two schemas, by name and type."""
    got = {f.name: _strip_nullability(f.dataType) for f in actual.fields}
    want = {f.name: _strip_nullability(f.dataType) for f in expected.fields}
    problems = [f"missing column {n} {t.simpleString()}" for n, t in want.items() if n not in got]
    problems += [f"unexpected column {n} {t.simpleString()}" for n, t in got.items() if n not in want]
    problems += [
        f"column {n} is {got[n].simpleString()}, expected {t.simpleString()}"
        for n, t in want.items()
        if n in got and got[n] != t
    ]
    return problems


def read_source(spark: SparkSession, root: str, name: str, expected: T.StructType | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet`` and check its schema.

    Columns come back in the expected order.  Parquet filters and column
    pruning still reach the scan, since this is a plain ``spark.read``.
    """
    expected = expected if expected is not None else SOURCE_SCHEMAS[name]
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    problems = schema_mismatches(df.schema, expected)
    if problems:
        raise SourceSchemaError(f"source {name}: " + "; ".join(problems))
    return df.select(*[f.name for f in expected.fields])


def read_seed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed UTF-8 lookup CSV with an explicit schema.

    Leading and trailing blanks are kept (two city names end in one), quoted
    values may hold line breaks, and a malformed row or another header fails
    the read instead of becoming nulls.
    """
    return (
        spark.read.option("header", True)
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .option("multiLine", True)
        .option("escape", '"')
        .schema(schema)
        .csv(path)
    )


class Sources:
    """The eight sources of one delivery, read from one folder."""

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._overrides = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._overrides:
            df = self._overrides[name]
            problems = schema_mismatches(df.schema, SOURCE_SCHEMAS[name])
            if problems:
                raise SourceSchemaError(f"source {name}: " + "; ".join(problems))
            return df.select(*SOURCE_SCHEMAS[name].fieldNames())
        return read_source(self.spark, self.root, name)

    def replace(self, **frames: DataFrame) -> "Sources":
        """The same delivery with some sources replaced by DataFrames."""
        merged = dict(self._overrides)
        merged.update(frames)
        return Sources(self.spark, self.root, merged)
