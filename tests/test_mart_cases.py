"""Hand-built deliveries for the mart's less obvious rules.

All names, emails and amounts below are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from starmart.operators.contracts import PrimaryKeyError
from starmart.plans.mart import refresh
from starmart.sources.files import SOURCE_SCHEMAS, Sources
from starmart.sources.store import TableStore

LOAD1 = "2024-01-01 00:00:00"
LOAD2 = "2024-02-01 00:00:00"


def customer(first, last, email):
    return (first, last, email, "555", "1 Road", "Town", "Land", "Z1")


def delivery(spark, small_dir, direct=(), flat=(), nested=(), customers=None, products=None, geography=None):
    def frame(name, rows):
        return spark.createDataFrame(list(rows), SOURCE_SCHEMAS[name])

    base = Sources(spark, small_dir)
    parts = {
        "direct_sales": frame("direct_sales", direct),
        "reseller_flat_sales": frame("reseller_flat_sales", flat),
        "reseller_nested_sales": frame("reseller_nested_sales", nested),
        "resellers": frame("resellers", [(1001, "R One", 0.15), (1002, "R Two", 0.2)]),
        "channels": frame("channels", [("in-store", 1), ("web", 2), ("mobile app", 3)]),
        "products": frame("products", products or [("Card A", "Alba", 1.1, "P-1"), ("Card B", "Brno", 2.0, "P-2")]),
        "geography": frame("geography", geography or [(1, "Alba", "C1", "R1"), (2, "Brno", "C2", "R2")]),
        "customers": frame(
            "customers", customers or [(1, "Ann", "Lee", "ann@x.test", "1", "a", "t", "c", "z")]
        ),
    }
    return base.replace(**parts)


def flat_sale(tx, reseller, product="Card A", qty=3, amount=3.3000000000000003, email="e@x.test", first="Zoe", last="Adams", date="2020-01-05", channel="web"):
    return (product, qty, amount, channel, first, last, email, "555", "1 Road", "Town", "Land", "Z1", "Alba", date, reseller, tx)


def direct_sale(tx, customer_id=1, product="P-1", qty=3, amount=3.3000000000000003, channel=1, date="2020-01-05"):
    return (tx, customer_id, product, amount, qty, channel, date)


def load(spark, scratch, src, when=LOAD1, store=None):
    store = store or TableStore(spark, scratch)
    return refresh(src, store, when), store


def test_direct_and_reseller_money_and_commission(spark, small_dir, scratch):
    src = delivery(spark, small_dir, direct=[direct_sale(0)], flat=[flat_sale(0, 1001)])
    mart, _ = load(spark, scratch, src)
    rows = {r.sales_agent_key: r for r in mart.fact().collect()}
    assert rows[0].total_amount == 3.3000000000000003 and rows[0].commissionpaid is None
    assert rows[1001].total_amount == 3.3 and rows[1001].commissionpct == 0.15
    assert rows[1001].commissionpaid == 0.15 * 3.3


def test_unknown_reseller_has_no_agent_and_passes_commission_check(spark, small_dir, scratch):
    src = delivery(spark, small_dir, flat=[flat_sale(0, 9999)])
    mart, _ = load(spark, scratch, src)
    row = mart.fact().first()
    assert row.sales_agent_key is None and row.commissionpct is None and row.sales_key is not None


def test_unknown_direct_customer_keeps_a_key(spark, small_dir, scratch):
    src = delivery(spark, small_dir, direct=[direct_sale(0, customer_id=77)])
    mart, _ = load(spark, scratch, src)
    assert mart.fact().first().customer_key is not None


def test_trailing_blank_city_does_not_match(spark, small_dir, scratch):
    src = delivery(spark, small_dir, direct=[direct_sale(0)], geography=[(1, "Alba ", "C1", "R1"), (2, "Brno", "C2", "R2")])
    mart, _ = load(spark, scratch, src)
    assert mart.fact().first().geography_key is None


def test_reseller_customers_collapse_column_by_column(spark, small_dir, scratch):
    src = delivery(
        spark,
        small_dir,
        flat=[flat_sale(0, 1001, first="Zoe", last="Adams"), flat_sale(1, 1001, first="Amy", last="Young"),
              flat_sale(2, 1002, first="Bo", last="Cole"), flat_sale(3, 1001, email="E@X.TEST")],
    )
    mart, _ = load(spark, scratch, src)
    resold = mart.table("dim_customer").where("original_customer_id is null")
    got = sorted((r.sales_agent_key, r.customer_email, r.customer_first_name, r.customer_last_name) for r in resold.collect())
    assert got == [(1001, "E@X.TEST", "Zoe", "Adams"), (1001, "e@x.test", "Amy", "Adams"), (1002, "e@x.test", "Bo", "Cole")]


def test_repeated_direct_customer_blocks_the_customer_dimension(spark, small_dir, scratch):
    twice = [(1, "Ann", "Lee", "a@x.test", "1", "a", "t", "c", "z"), (1, "Ann", "Lee", "a@x.test", "1", "a", "t", "c", "z")]
    src = delivery(spark, small_dir, direct=[direct_sale(0)], customers=twice)
    with pytest.raises(PrimaryKeyError):
        load(spark, scratch, src)


def test_repeat_load_scopes_reseller_ids_and_replaces_corrections(spark, small_dir, scratch):
    first = delivery(spark, small_dir, flat=[flat_sale(0, 1001, qty=1, amount=1.1), flat_sale(0, 1002, qty=1, amount=1.1)])
    mart, store = load(spark, scratch, first)
    second = delivery(spark, small_dir, flat=[flat_sale(0, 1001, qty=2, amount=2.2)])
    mart = refresh(second, store, LOAD2)
    staged = sorted((r.reseller_id, r.transaction_id, r.quantity) for r in mart.table("staging_flat_reseller_sales").collect())
    assert staged == [(1001, 0, 2), (1002, 0, 1)]
    assert sorted((r.sales_agent_key, r.qty) for r in mart.fact().collect()) == [(1001, 2), (1002, 1)]


def test_rerunning_a_finished_load_changes_nothing(spark, small_dir, scratch):
    src = delivery(spark, small_dir, direct=[direct_sale(0), direct_sale(0)])
    mart, store = load(spark, scratch, src)
    before = {n: store.versions(layer, n) for layer, n in [("core", "fact_sales"), ("staging", "staging_direct_sales")]}
    refresh(src, store, LOAD1)
    refresh(src, TableStore(spark, scratch), LOAD1)
    after = {n: store.versions(layer, n) for layer, n in [("core", "fact_sales"), ("staging", "staging_direct_sales")]}
    assert before == after
    assert mart.fact().count() == 2


def test_bad_sale_date_fails_the_load(spark, small_dir, scratch):
    src = delivery(spark, small_dir, flat=[flat_sale(0, 1001, date="not a date")])
    with pytest.raises(Exception):
        load(spark, scratch, src)


def test_drifted_source_is_refused(spark, small_dir, scratch):
    from starmart.sources.files import SourceSchemaError

    src = delivery(spark, small_dir)
    bad = src["direct_sales"].withColumn("qty", F.col("qty").cast("double"))
    with pytest.raises(SourceSchemaError):
        src.replace(direct_sales=bad)["direct_sales"]


def test_key_violations_are_reported_for_a_refused_dimension(spark, small_dir):
    from starmart.plans.checks import dimension_key_violations
    from starmart.plans.mart import candidate_dimensions

    twice = [(1, "Ann", "Lee", "a@x.test", "1", "a", "t", "c", "z"), (1, "Ann", "Lee", "a@x.test", "1", "a", "t", "c", "z")]
    src = delivery(spark, small_dir, direct=[direct_sale(0)], customers=twice)
    rows = [tuple(r) for r in dimension_key_violations(candidate_dimensions(src)).collect()]
    assert len(rows) == 1 and rows[0][0] == "dim_customer" and rows[0][2] == 2


def test_watermark_is_recorded_with_the_staged_table(spark, small_dir, scratch):
    from starmart.plans.mart import stored_watermark

    src = delivery(spark, small_dir, direct=[direct_sale(0)])
    mart, store = load(spark, scratch, src)
    assert stored_watermark(store, "staging", "staging_direct_sales") == LOAD1
    scanned = mart.table("staging_direct_sales").agg(F.max("loaded_timestamp")).first()[0]
    assert scanned.strftime("%Y-%m-%d %H:%M:%S") == LOAD1


def test_a_repeated_product_name_does_not_multiply_sales(spark, odd_dir):
    from starmart.jobs import fresh_store
    from starmart.plans.mart import refresh
    from starmart.sources.files import SALES_SOURCES, Sources

    sources = Sources(spark, odd_dir)
    fact = refresh(sources, fresh_store(spark, "names")).fact()
    assert fact.count() == sum(sources[name].count() for name in SALES_SOURCES)


def test_a_refused_delivery_changes_nothing(spark, small_dir):
    import pytest
    from pyspark.sql import functions as F

    from starmart.jobs import fresh_store
    from starmart.plans.mart import DEFAULT_LOAD_TIME, DeliveryError, refresh
    from starmart.sources.files import SourceSchemaError, Sources

    store, sources = fresh_store(spark, "refused"), Sources(spark, small_dir)
    cut = sources.replace(direct_sales=sources["direct_sales"].limit(100))
    first = refresh(cut, store, DEFAULT_LOAD_TIME).fact().count()
    version = store.versions("core", "dim_date")
    with pytest.raises(DeliveryError):
        refresh(sources, store, DEFAULT_LOAD_TIME)
    drifted = sources.replace(reseller_flat_sales=sources["reseller_flat_sales"].withColumn("note", F.lit("x")))
    with pytest.raises(SourceSchemaError):
        refresh(drifted, store, "2031-01-01 00:00:00")
    assert store.versions("core", "dim_date") == version
    assert refresh(sources, store, "2031-01-02 00:00:00").fact().count() > first


def test_the_same_seed_draws_the_same_sample_from_another_load(spark, small_dir):
    from starmart import jobs

    draw = lambda seed: sorted(map(str, jobs.sample_sales_stratified(spark, small_dir, seed).collect()))
    one = draw(7)
    jobs_stored, jobs.stored_mart = jobs.stored_mart, lambda s, d: jobs.refresh(jobs.Sources(s, d), jobs.fresh_store(s, "again"))
    try:
        assert draw(7) == one and draw(8) != one
    finally:
        jobs.stored_mart = jobs_stored
