"""The synthetic delivery: shapes, distributions, partition independence,
and a clean mart built from it."""

from pyspark.sql import functions as F

from starmart.plans.checks import mart_quality_report
from starmart.plans.mart import refresh
from starmart.sources import synthetic
from starmart.sources.files import SOURCE_SCHEMAS, Sources, schema_mismatches
from starmart.sources.store import TableStore


def small(spark):
    return synthetic.delivery(spark, n_direct=3000, n_per_reseller=400, n_customers=500, n_products=60, seed=3)


def test_shapes_and_ranges(spark):
    d = small(spark)
    for name, df in d.items():
        assert schema_mismatches(df.schema, SOURCE_SCHEMAS[name]) == [], name
    direct = d["direct_sales"]
    r = direct.agg(
        F.min("qty"), F.max("qty"), F.min("customer_id"), F.max("customer_id"), F.min("bought_date"), F.max("bought_date"),
        F.countDistinct("channel_id"), F.count(F.lit(1)),
    ).first()
    assert (r[0], r[1]) == (1, 5) and r[2] >= 1 and r[3] <= 499
    assert r[4] >= "2019-01-01" and r[5] <= "2021-01-30" and r[6] == 3 and r[7] == 3000
    flat = d["reseller_flat_sales"]
    per = {x.reseller_id: (x.n, x.lo, x.hi) for x in flat.groupBy("reseller_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("transaction_id").alias("lo"), F.max("transaction_id").alias("hi")).collect()}
    assert per == {1001: (400, 0, 399), 1002: (400, 0, 399)}
    products = d["products"]
    assert products.select("name").distinct().count() == 60
    assert products.where(~F.col("product_id").rlike(r"^PROD-\d{4}-[A-Z]{3}$")).count() == 0
    prices = products.agg(F.min("price"), F.max("price")).first()
    assert prices[0] >= 1.5 and prices[1] <= 4.4
    shares = {x.sales_channel: x.n for x in flat.groupBy("sales_channel").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert shares["in-store"] < shares["web"] and shares["in-store"] < shares["mobile app"]


def test_same_rows_under_any_partitioning(spark):
    a = small(spark)["reseller_nested_sales"].collect()
    spark.conf.set("spark.sql.leafNodeDefaultParallelism", "3")
    try:
        b = small(spark)["reseller_nested_sales"].collect()
    finally:
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
    assert sorted(map(repr, a)) == sorted(map(repr, b))


def test_written_delivery_builds_a_clean_mart(spark, scratch):
    synthetic.write_sources(spark, f"{scratch}/src", scale=0.002, seed=5)
    mart = refresh(Sources(spark, f"{scratch}/src"), TableStore(spark, f"{scratch}/wh"))
    names = ["dim_date", "dim_geography", "dim_channel", "dim_sales_agent", "dim_product", "dim_customer", "fact_sales"]
    report = {(r.table_name, r.check_name): r.failures for r in mart_quality_report({n: mart.table(n) for n in names}).collect()}
    assert len(report) == 32
    assert {k: v for k, v in report.items() if v} == {}
    assert mart.fact().count() == 2000 + 2 * 100 + 2 * 100
