"""The mart's declared data checks and check reports over the star schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.contracts import key_violations
from starmart.operators.quality import (
    AcceptedValuesCheck,
    GrainCheck,
    RowCheck,
    UniqueCheck,
    commission_null_iff_direct_violation,
    not_null,
    quality_report,
)
from starmart.plans.schemas import CORE_TABLES

# Channel names the channel dimension may hold.
ACCEPTED_CHANNEL_NAMES = ("in-store", "web", "mobile app")

# Columns declared unique, per table, in declaration order.
UNIQUE_COLUMNS = [
    ("dim_channel", "channel_key"),
    ("dim_channel", "channel_name"),
    ("fact_sales", "sales_key"),
    ("dim_sales_agent", "sales_agent_key"),
    ("dim_customer", "customer_key"),
    ("dim_geography", "geography_key"),
    ("dim_product", "product_key"),
    ("dim_date", "date_key"),
    ("dim_date", "date_value"),
]

# Columns declared not null, per table.
NOT_NULL_COLUMNS = [
    ("dim_channel", "channel_key"),
    ("dim_channel", "channel_name"),
    ("fact_sales", "sales_key"),
    ("fact_sales", "channel_key"),
    ("fact_sales", "bought_date_key"),
    ("fact_sales", "customer_key"),
    ("fact_sales", "geography_key"),
    ("fact_sales", "product_key"),
    ("fact_sales", "qty"),
    ("fact_sales", "total_amount"),
    ("dim_sales_agent", "sales_agent_key"),
    ("dim_customer", "customer_key"),
    ("dim_customer", "customer_email"),
    ("dim_geography", "geography_key"),
    ("dim_product", "product_key"),
    ("dim_date", "date_key"),
    ("dim_date", "date_value"),
]

DIMENSION_KEYS = [(name, keys[0]) for name, (_, keys) in CORE_TABLES.items() if keys]


def mart_checks() -> list:
    """The 32 checks of the finished mart."""
    checks: list = []
    checks += [UniqueCheck(t, c) for t, c in UNIQUE_COLUMNS]
    checks += [not_null(t, c) for t, c in NOT_NULL_COLUMNS]
    checks.append(AcceptedValuesCheck("dim_channel", "channel_name", ACCEPTED_CHANNEL_NAMES))
    checks.append(RowCheck("dim_product", "price_positive", F.col("product_price") <= 0))
    checks.append(
        RowCheck(
            "dim_sales_agent",
            "commission_pct_valid",
            (F.col("commission_pct") < 0) | (F.col("commission_pct") > 1),
        )
    )
    checks.append(RowCheck("fact_sales", "commission_null_iff_direct", commission_null_iff_direct_violation()))
    checks.append(GrainCheck("fact_sales", ("sales_key",)))
    checks.append(RowCheck("fact_sales", "amount_positive", F.col("total_amount") <= 0))
    return checks


def mart_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Failure count of each of the 32 checks (table_name, check_name, failures)."""
    return quality_report(tables, mart_checks())


def repeated_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Every repeated non-null value of the columns declared unique:
    (table_name, column_name, value as text, occurrences)."""
    parts = []
    for table, column in UNIQUE_COLUMNS:
        df = tables[table].where(F.col(column).isNotNull())
        counted = df.groupBy(F.col(column).cast("string").alias("value")).agg(
            F.count(F.lit(1)).alias("occurrences")
        )
        parts.append(
            counted.where(F.col("occurrences") > 1).select(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "occurrences"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Null rows in each column declared not null, one aggregation per table."""
    parts = []
    by_table: dict[str, list[str]] = {}
    for t, c in NOT_NULL_COLUMNS:
        by_table.setdefault(t, []).append(c)
    for table, cols in by_table.items():
        agg = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
        stack = ", ".join(f"'{c}', n{i}" for i, c in enumerate(cols))
        parts.append(
            agg.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, null_rows)").select(
                F.lit(table).alias("table_name"), "column_name", F.col("null_rows").cast("bigint")
            )
        )
    return reduce(DataFrame.unionByName, parts)


def dimension_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Null or repeated keys of each dimension: (table_name, key_value, rows)."""
    parts = []
    for table, key in DIMENSION_KEYS:
        bad = key_violations(tables[table], [key])
        parts.append(
            bad.select(
                F.lit(table).alias("table_name"),
                F.col(key).cast("string").alias("key_value"),
                F.col("rows").cast("bigint"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


# Fact column, dimension and dimension key of each foreign key.
FOREIGN_KEYS = [
    ("customer_key", "dim_customer", "customer_key"),
    ("product_key", "dim_product", "product_key"),
    ("channel_key", "dim_channel", "channel_key"),
    ("sales_agent_key", "dim_sales_agent", "sales_agent_key"),
    ("geography_key", "dim_geography", "geography_key"),
    ("bought_date_key", "dim_date", "date_key"),
]


def foreign_key_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """Per fact foreign key: rows with a null value and rows whose value has
    no dimension row.

    The fact is scanned once: each row is unfolded into one (column, value)
    pair per key and counted per pair, which aggregates partially before the
    shuffle.  Only those per-value counts, one row per distinct value, are
    compared with the dimensions, so a hot value never skews a join.
    """
    fact = tables["fact_sales"]
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(col).alias("column_name"), F.col(col).cast("string").alias("value"))
                for col, _, _ in FOREIGN_KEYS
            ]
        )
    ).alias("p")
    counts = (
        fact.select(pairs)
        .select("p.column_name", "p.value")
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    dim_keys = reduce(
        DataFrame.unionByName,
        [
            tables[dim].select(F.lit(col).alias("column_name"), F.col(key).cast("string").alias("value")).distinct()
            for col, dim, key in FOREIGN_KEYS
        ],
    ).withColumn("known", F.lit(True))
    joined = counts.join(dim_keys, ["column_name", "value"], "left")
    summary = joined.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("null_rows"),
        F.sum(F.when(F.col("value").isNotNull() & F.col("known").isNull(), F.col("n")).otherwise(0))
        .cast("bigint")
        .alias("orphan_rows"),
    )
    spark = fact.sparkSession
    all_columns = spark.createDataFrame([(c,) for c, _, _ in FOREIGN_KEYS], "column_name string")
    return all_columns.join(summary, "column_name", "left").select(
        "column_name",
        F.coalesce("null_rows", F.lit(0)).cast("bigint").alias("null_rows"),
        F.coalesce("orphan_rows", F.lit(0)).cast("bigint").alias("orphan_rows"),
    )


def row_checks_by_month(fact: DataFrame) -> DataFrame:
    """Rows and failures of each check that judges single fact rows, per sale
    month; undated sales form a month of their own."""
    failing = {f"not_null_{c}": F.col(c).isNull() for table, c in NOT_NULL_COLUMNS if table == "fact_sales"}
    failing |= {"commission_null_iff_direct": commission_null_iff_direct_violation(), "amount_positive": F.col("total_amount") <= 0}
    month = F.floor(F.col("bought_date_key") / 100).cast("int").alias("sale_month")
    counted = fact.groupBy(month).agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(bad).alias(name) for name, bad in failing.items()])
    results = F.array(*[F.struct(F.lit(name).alias("check_name"), "rows", F.col(name).alias("failures")) for name in failing])
    return counted.select("sale_month", F.inline(results))
