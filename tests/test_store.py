import pytest
from pyspark.sql import functions as F

from starmart.sources.store import TableStore


def test_publish_read_and_versions(spark, scratch):
    store = TableStore(spark, scratch)
    assert not store.exists("core", "t")
    store.publish("core", "t", spark.createDataFrame([(1, "a")], "k int, v string"))
    store.publish("core", "t", spark.createDataFrame([(2, "b")], "k int, v string"))
    assert store.versions("core", "t") == [1, 2]
    assert [tuple(r) for r in store.read("core", "t").collect()] == [(2, "b")]
    assert [tuple(r) for r in store.read("core", "t", version=1).collect()] == [(1, "a")]


def test_refused_write_keeps_previous_version(spark, scratch):
    store = TableStore(spark, scratch)
    store.publish("core", "t", spark.createDataFrame([(1,)], "k int"))

    def refuse(df):
        raise ValueError("bad")

    with pytest.raises(ValueError):
        store.publish("core", "t", spark.createDataFrame([(9,)], "k int"), validate=refuse)
    assert store.versions("core", "t") == [1]
    assert [r.k for r in store.read("core", "t").collect()] == [1]


def test_reading_while_replacing_the_same_table(spark, scratch):
    store = TableStore(spark, scratch)
    store.publish("core", "t", spark.range(10).select(F.col("id").alias("k")))
    current = store.read("core", "t")
    store.publish("core", "t", current.select((F.col("k") + 100).alias("k")))
    assert sorted(r.k for r in store.read("core", "t").collect()) == list(range(100, 110))


def test_empty_table_round_trip(spark, scratch):
    store = TableStore(spark, scratch)
    out = store.publish("core", "t", spark.createDataFrame([], "k int, v string"))
    assert out.count() == 0 and out.columns == ["k", "v"]


def test_partitioned_write_prunes_and_keeps_null_partition(spark, scratch, capsys):
    store = TableStore(spark, scratch)
    df = spark.createDataFrame([(1, 202001), (2, 202001), (3, 202002), (4, None)], "id int, m int")
    store.publish("core", "p", df, partition_by=["m"])
    back = store.read("core", "p")
    assert back.columns == ["id", "m"]
    assert sorted(r.id for r in back.where("m = 202001").collect()) == [1, 2]
    assert [r.id for r in back.where("m is null").collect()] == [4]
    back.where("m = 202001").explain()
    assert "PartitionFilters" in capsys.readouterr().out


def test_fact_by_month_partitions_and_corrections(spark, scratch, capsys):
    from starmart.plans.core import write_fact_by_month

    store = TableStore(spark, scratch)
    fact = spark.createDataFrame(
        [("a", 20200105), ("b", 20200210), ("c", None), ("d", 20200111)], "sales_key string, bought_date_key int"
    )
    written = write_fact_by_month(store, fact)
    jan = written.where("sale_month = 202001")
    assert sorted(r.sales_key for r in jan.collect()) == ["a", "d"]
    jan.explain()
    assert "PartitionFilters: [isnotnull(sale_month" in capsys.readouterr().out
    # A correction moves sale "a" to February; January keeps no copy.
    moved = fact.where("sales_key != 'a'").unionByName(spark.createDataFrame([("a", 20200201)], fact.schema))
    again = write_fact_by_month(store, moved)
    assert sorted(r.sales_key for r in again.where("sale_month = 202001").collect()) == ["d"]
    assert sorted(r.sales_key for r in again.where("sale_month = 202002").collect()) == ["a", "b"]
    assert [r.sales_key for r in again.where("sale_month is null").collect()] == ["c"]


def month(df):
    return F.floor(F.col("d") / 100).cast("int")


def test_upsert_by_value_rewrites_only_touched_folders(spark, scratch):
    store = TableStore(spark, scratch)
    rows = [("a", 20200105, 1), ("b", 20200210, 1), ("c", None, 1), ("d", 20200311, 1), (None, 20200312, 1)]
    store.upsert_by_value("core", "f", spark.createDataFrame(rows, "k string, d int, v int"), ["k"], month)
    first = store.commit_record("core", "f")["parts"]
    assert set(first) == {"202001", "202002", "202003", "null"}
    # "a" moves from January to February, "e" is new in March; nothing else changes.
    batch = spark.createDataFrame([("a", 20200220, 2), ("e", 20200301, 2), ("e", 20200301, 2)], "k string, d int, v int")
    out = store.upsert_by_value("core", "f", batch, ["k"], month)
    parts = store.commit_record("core", "f")["parts"]
    assert "202001" not in parts
    assert parts["null"] == first["null"]
    assert parts["202002"] != first["202002"] and parts["202003"] != first["202003"]
    got = sorted(map(repr, out.collect()))
    expected = [("b", 20200210, 1), ("c", None, 1), ("d", 20200311, 1), (None, 20200312, 1),
                ("a", 20200220, 2), ("e", 20200301, 2), ("e", 20200301, 2)]
    assert got == sorted(map(repr, spark.createDataFrame(expected, "k string, d int, v int").collect()))
    assert out.columns == ["k", "d", "v"]
    assert [tuple(r) for r in store.read("core", "f", values=[None]).collect()] == [("c", None, 1)]


def test_upsert_by_value_with_empty_batch_keeps_rows(spark, scratch):
    store = TableStore(spark, scratch)
    df = spark.createDataFrame([("a", 20200105)], "k string, d int")
    store.upsert_by_value("core", "f", df, ["k"], month)
    out = store.upsert_by_value("core", "f", df.where("false"), ["k"], month)
    assert [tuple(r) for r in out.collect()] == [("a", 20200105)]


def test_clone_shares_folders_and_diverges_on_write(spark, scratch):
    source = TableStore(spark, f"{scratch}/a")
    df = spark.createDataFrame([("a", 20200105), ("b", 20200210)], "k string, d int")
    source.upsert_by_value("core", "f", df, ["k"], month)
    copy = TableStore(spark, f"{scratch}/b")
    assert sorted(map(tuple, copy.clone("core", "f", source).collect())) == [("a", 20200105), ("b", 20200210)]
    copy.upsert_by_value("core", "f", spark.createDataFrame([("a", 20200106)], "k string, d int"), ["k"], month)
    assert sorted(map(tuple, copy.read("core", "f").collect())) == [("a", 20200106), ("b", 20200210)]
    assert sorted(map(tuple, source.read("core", "f").collect())) == [("a", 20200105), ("b", 20200210)]
    assert copy.commit_record("core", "f")["parts"]["202002"] == f"{source.table_dir('core', 'f')}/{source.commit_record('core', 'f')['parts']['202002']}"
