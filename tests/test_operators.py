import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from starmart.operators.contracts import ContractError, contract_problems, enforce_contract, key_violations, parse_contract
from starmart.operators.dedup import collapse_by_min, latest_per_key
from starmart.operators.incremental import SchemaDriftError, guard_schema, high_watermark, newer_than, schema_diff, upsert_by_key
from starmart.operators.relational import add_member, flatten_struct, lookup, union_widening
from starmart.operators import quality


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_replaces_keys_inserts_batch_and_keeps_null_keys(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k int, v string")
    batch = spark.createDataFrame([("B", 2), ("B2", 2), ("C", 3), ("N", None)], "v string, k int")
    out = upsert_by_key(target, batch, ["k"])
    assert out.columns == ["k", "v"]
    assert sorted(map(repr, out.collect())) == sorted(
        map(repr, spark.createDataFrame([(1, "a"), (None, "n"), (2, "B"), (2, "B2"), (3, "C"), (None, "N")], "k int, v string").collect())
    )


def test_upsert_on_missing_target_is_the_batch(spark):
    batch = spark.createDataFrame([(1, "a"), (1, "a")], "k int, v string")
    assert upsert_by_key(None, batch, ["k"]).count() == 2


def test_upsert_composite_key_scopes_by_reseller(spark):
    # Two resellers both have transaction 0; a batch from 1001 leaves 1002 alone.
    target = spark.createDataFrame([(1001, 0, 1.0), (1002, 0, 2.0)], "r bigint, t bigint, a double")
    batch = spark.createDataFrame([(1001, 0, 9.0)], "r bigint, t bigint, a double")
    assert rows(upsert_by_key(target, batch, ["r", "t"])) == [(1001, 0, 9.0), (1002, 0, 2.0)]


def test_watermark_keeps_rows_strictly_newer(spark):
    ts = lambda s: dt.datetime.fromisoformat(s)
    src = spark.createDataFrame(
        [(1, ts("2024-01-01 00:00:00")), (2, ts("2024-01-02 00:00:00")), (3, ts("2024-01-03 00:00:00"))],
        "id int, loaded_timestamp timestamp",
    )
    target = src.where("id <= 2")
    assert [r.id for r in newer_than(src, high_watermark(target)).collect()] == [3]
    empty = src.where("false")
    assert high_watermark(empty) is None
    assert newer_than(src, high_watermark(empty)).count() == 3
    assert newer_than(src, high_watermark(None)).count() == 3


def test_schema_diff_and_guard(spark):
    a = spark.createDataFrame([(1, "x", 2.0)], "q bigint, s string, d double")
    b = a.withColumn("q", F.col("q").cast("double")).drop("s").withColumn("extra", F.lit(1))
    assert schema_diff(a.schema, b.schema) == [
        ("extra", "added", None, "int"),
        ("q", "retyped", "bigint", "double"),
        ("s", "removed", "string", None),
    ]
    assert schema_diff(a.schema, a.select("d", "s", "q").schema) == []
    with pytest.raises(SchemaDriftError):
        guard_schema("t", a, b)


def test_contract_problems_and_order(spark):
    contract = parse_contract("a int, b string")
    df = spark.createDataFrame([("x", 1, 2)], "b string, a bigint, c int")
    assert contract_problems(df.schema, contract) == [("a", "type", "int", "bigint"), ("c", "extra", None, "int")]
    with pytest.raises(ContractError):
        enforce_contract(df, contract)
    ok = spark.createDataFrame([("x", 1)], "b string, a int")
    assert enforce_contract(ok, contract).columns == ["a", "b"]


def test_key_violations_reports_null_and_repeated(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k int")
    assert rows(key_violations(df, ["k"]).fillna(-1)) == [(-1, 1), (1, 2)]


def test_collapse_takes_minimum_per_column(spark):
    # The names are made up for the test.  One reseller and email with (Zoe, Adams) and (Amy, Young) collapse to (Amy, Adams);
    # two null emails form one customer.
    df = spark.createDataFrame(
        [(1, "e", "Zoe", "Adams"), (1, "e", "Amy", "Young"), (1, None, "X", None), (1, None, None, "Y")],
        "r int, email string, first string, last string",
    )
    out = collapse_by_min(df, ["r", "email"], ["first", "last"], count_as="n")
    got = {r.email: (r.first, r.last, r.n) for r in out.collect()}
    assert got == {"e": ("Amy", "Adams", 2), None: ("X", "Y", 2)}


def test_latest_per_key_is_deterministic(spark):
    ts = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(1, "b", ts), (1, "a", ts), (2, "z", ts)], "k int, v string, t timestamp")
    for parts in (1, 3):
        out = latest_per_key(df.repartition(parts), ["k"], [F.col("t").desc()])
        assert rows(out.select("k", "v")) == [(1, "a"), (2, "z")]


def test_lookup_broadcasts_small_dimension_and_keeps_misses(spark, capsys):
    facts = spark.createDataFrame([(1,), (2,), (None,)], "id int")
    dim = spark.createDataFrame([(1, "one")], "key int, name string")
    out = lookup(facts, dim, "id", "key", {"name": "name"})
    assert sorted(map(repr, out.collect())) == sorted(
        map(repr, spark.createDataFrame([(1, "one"), (2, None), (None, None)], "id int, name string").collect())
    )
    out.explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out


def test_lookup_without_bound_is_not_hinted(spark, capsys):
    facts = spark.createDataFrame([(1,)], "id int")
    dim = spark.createDataFrame([(1, "one")], "key int, name string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lookup(facts, dim, "id", "key", {"name": "name"}, broadcast_limit=None).explain()
        assert "BroadcastHashJoin" not in capsys.readouterr().out
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_lookup_repeated_dimension_key_multiplies_rows(spark):
    facts = spark.createDataFrame([("p",)], "name string")
    dim = spark.createDataFrame([("p", 1), ("p", 2)], "name string, key int")
    assert lookup(facts, dim, "name", "name", {"key": "key"}).count() == 2


def test_flatten_struct_null_record(spark):
    df = spark.createDataFrame([(1, ("a", "b")), (2, None)], "id int, c struct<x:string,y:string>")
    out = flatten_struct(df, "c", {"cx": "x", "cy": "y"})
    assert out.columns == ["id", "cx", "cy"]
    assert rows(out.fillna("-")) == [(1, "a", "b"), (2, "-", "-")]


def test_union_widening_and_member(spark):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("q", T.LongType()), T.StructField("a", T.DoubleType())])
    a = spark.createDataFrame([(1, 1.5)], "q int, a double")
    b = spark.createDataFrame([(decimal.Decimal("2.250"), 2)], "a decimal(18,3), q int")
    out = union_widening(schema, a, b)
    assert out.schema == schema and rows(out) == [(1, 1.5), (2, 2.25)]
    dim = spark.createDataFrame([(5, "x", None)], "k int, n string, r double")
    assert rows(add_member(dim, {"k": 0, "n": "Direct Sales"}).fillna(-1.0)) == [(0, "Direct Sales", -1.0), (5, "x", -1.0)]


def test_checks_pass_clean_and_count_planted_faults(spark):
    amounts = spark.createDataFrame([(-1.0,), (0.0,), (0.01,), (None,)], "a double")
    assert sorted(r.a for r in quality.check_positive(amounts, "a").collect()) == [-1.0, 0.0]
    rates = spark.createDataFrame([(-0.1,), (0.0,), (1.0,), (1.1,), (None,)], "r double")
    assert sorted(r.r for r in quality.check_in_range(rates, "r", 0, 1).collect()) == [-0.1, 1.1]
    agents = spark.createDataFrame(
        [(0, None), (0, 0.1), (1001, 0.1), (1001, None), (None, None)], "sales_agent_key int, commissionpct double"
    )
    bad = quality.check_null_iff(agents, quality.commission_null_iff_direct_violation())
    assert rows(bad.fillna(-1)) == [(0, 0.1), (1001, -1.0)]
    names = spark.createDataFrame([("web",), ("Web",), ("Web",), (None,)], "n string")
    assert rows(quality.check_accepted_values(names, "n", ["web"])) == [("Web", 2)]
    keys = spark.createDataFrame([("a",), ("a",), (None,), (None,)], "k string")
    assert rows(quality.check_unique(keys, "k")) == [("a", 2)]
    assert quality.check_grain(keys, ["k"]).count() == 1
    assert quality.check_grain(spark.createDataFrame([("a",), ("b",)], "k string"), ["k"]).count() == 0


def test_conform_pad_and_strict_casts(spark):
    from pyspark.sql import types as T

    from starmart.operators.relational import cast_columns, conform, pad

    df = spark.createDataFrame([(1, "x")], "`Reseller ID` bigint, `Product name` string")
    out = conform(df, {"reseller_id": "Reseller ID", "again": "Reseller ID", "product_name": "Product name"})
    assert out.columns == ["reseller_id", "again", "product_name"] and tuple(out.first()) == (1, 1, "x")
    schema = T.StructType([T.StructField("reseller_id", T.IntegerType()), T.StructField("rate", T.DoubleType()),
                           T.StructField("kind", T.StringType())])
    padded = pad(out, schema, {"kind": "direct"})
    assert padded.schema.simpleString() == schema.simpleString() and tuple(padded.first()) == (1, None, "direct")
    big = spark.createDataFrame([(2**40,)], "v bigint")
    with pytest.raises(Exception):
        cast_columns(big, {"v": "int"}).collect()


def test_seed_keeps_blanks_and_fails_on_bad_rows(spark, scratch):
    from starmart.sources.files import SOURCE_SCHEMAS, read_seed

    # Made-up city rows for the test.
    path = f"{scratch}/geo.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write("id,cityname,countryname,regionname\n1,Alba ,Lorland,North\n2,Brünn,Vovaland,Central\n")
    rows = [tuple(r) for r in read_seed(spark, path, SOURCE_SCHEMAS["geography"]).collect()]
    assert rows == [(1, "Alba ", "Lorland", "North"), (2, "Brünn", "Vovaland", "Central")]
    bad = f"{scratch}/bad.csv"
    with open(bad, "w", encoding="utf-8") as f:
        f.write("id,cityname,countryname,regionname\nx,Alba,Lorland,North\n")
    with pytest.raises(Exception):
        read_seed(spark, bad, SOURCE_SCHEMAS["geography"]).collect()
