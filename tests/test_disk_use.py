"""What the store and the reports shuffle and write, beside their results."""

from starmart.functions.keys import packed, unpacked
from starmart.jobs import stored_mart
from starmart.operators.incremental import without_keys
from starmart.plans import core, mart
from starmart.plans.schemas import DIM_CUSTOMER
from starmart.sources.files import Sources
from starmart.sources.store import TableStore, shared_root


def test_derived_table_shares_files_and_keeps_all_rows(spark, tmp_path):
    store = TableStore(spark, f"{shared_root(spark)}/{tmp_path.name}-shared")
    month = lambda df: df["month"]
    for name, first in (("one", 0), ("two", 100)):
        df = spark.range(first, first + 50).selectExpr("id", "cast(id % 3 as int) as month")
        store.publish_by_value("staging", name, df, month(df))
    both = store.derive_by_value("staging", "both", [("staging", "two")], lambda two: two, month, as_is=("staging", "one"))
    assert sorted(r.id for r in both.collect()) == [*range(50), *range(100, 150)]
    parts = store.commit_record("staging", "both")["parts"]
    assert all(any("/staging/one/" in folder for folder in folders) for folders in parts.values())
    version = store.versions("staging", "both")
    store.derive_by_value("staging", "both", [("staging", "two")], lambda two: two, month, as_is=("staging", "one"))
    assert store.versions("staging", "both") == version


def test_customer_dimension_shares_the_staged_customers_files(spark, small_dir):
    mart = stored_mart(spark, small_dir)
    staged = mart.store.commit_record("staging", "staging_customers")["data"]
    assert all(f"/staging/staging_customers/{staged}/" in file for file in mart.table("dim_customer").inputFiles())
    columns = mart.table("dim_customer").columns
    assert columns == DIM_CUSTOMER.fieldNames()
    assert mart.table("dim_customer").exceptAll(mart.table("staging_customers").select(*columns)).isEmpty()
    assert mart.table("dim_customer").count() == mart.table("staging_customers").count()


def test_fact_shares_the_files_of_staged_direct_sales(spark, small_dir):
    loaded = stored_mart(spark, small_dir)
    direct = loaded.table("staging_direct_sales")
    assert set(direct.inputFiles()) <= set(loaded.fact().inputFiles())
    computed = core.fact_sales(direct, loaded.table("dim_sales_agent"))
    stored = loaded.fact().where("sales_agent_key = 0")
    assert stored.count() == direct.count()
    assert computed.exceptAll(stored).isEmpty()


def test_large_delivery_is_filed_by_month_without_a_shuffle(spark, small_dir, tmp_path, monkeypatch):
    sales = Sources(spark, small_dir)["direct_sales"]
    assert mart.by_month("direct_sales", sales, 1) is not sales
    monkeypatch.setattr(mart, "ROWS_TO_FILE_ALONE", 0)
    assert mart.by_month("direct_sales", sales, 1) is sales
    fact = mart.refresh(Sources(spark, small_dir), TableStore(spark, f"{shared_root(spark)}/{tmp_path.name}-alone")).fact()
    expected = stored_mart(spark, small_dir).fact()
    assert fact.count() == expected.count()
    assert fact.exceptAll(expected).isEmpty()


def test_few_remaining_rows_are_found_without_shuffling_whole_rows(spark):
    target = spark.range(1000).selectExpr("nullif(id, 7) as id", "repeat('x', 50) as text")
    batch = spark.range(10, 1000)
    left, in_place = without_keys(target, batch, ["id"], broadcast_limit=50)
    assert in_place
    assert sorted(-1 if r.id is None else r.id for r in left.collect()) == [-1, 0, 1, 2, 3, 4, 5, 6, 8, 9]


def test_packed_keys_keep_text_and_order(spark):
    keys = spark.range(50).selectExpr("md5(cast(id as string)) as key")
    assert all(r.key == r.again for r in keys.select("key", unpacked(packed("key")).alias("again")).collect())
    assert [r.key for r in keys.orderBy(packed("key")).collect()] == sorted(r.key for r in keys.collect())
