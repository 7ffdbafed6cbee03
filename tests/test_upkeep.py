"""Deliveries told apart by content, and changes to the whole stored mart.

All names, emails and amounts below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.functions.text import folded
from starmart.operators.fuzzy import near_names
from starmart.operators.pairs import common_groups
from starmart.plans import audits, history, reports
from starmart.plans.mart import LAYER_OF, DeliveryError, refresh, rewritten_months
from starmart.plans.register import deliver, registered_deliveries
from starmart.sources.store import TableStore
from tests.test_mart_cases import LOAD1, LOAD2, delivery, direct_sale, flat_sale

LOAD3 = "2024-03-01 00:00:00"


def versions(store):
    return {name: store.versions(layer, name) for name, layer in LAYER_OF.items()}


def rows(df, *columns):
    return sorted(map(repr, df.select(*(columns or df.columns)).collect()))


@pytest.fixture()
def store(spark, scratch):
    return TableStore(spark, scratch)


def test_changed_or_outdated_deliveries_are_refused(spark, small_dir, store):
    one = delivery(spark, small_dir, direct=[direct_sale(0, amount=1.0), direct_sale(1, amount=2.0)])
    swapped = delivery(spark, small_dir, direct=[direct_sale(1, amount=2.0), direct_sale(0, amount=1.0)])
    doubled = delivery(spark, small_dir, direct=[direct_sale(0, amount=2.0), direct_sale(1, amount=4.0)])
    deliver(one, store, LOAD2)
    before = versions(store)
    assert deliver(swapped, store, LOAD2).outcome == "unchanged"
    for when in (LOAD2, LOAD1):  # equal row counts, then an older load time
        with pytest.raises(DeliveryError):
            deliver(doubled, store, when)
    assert versions(store) == before
    assert {r.total_amount for r in deliver(doubled, store, LOAD3).fact().collect()} == {2.0, 4.0}
    outcomes = [(r.outcome, r.fact_rows, r.revenue) for r in registered_deliveries(store).orderBy("delivery").collect()]
    assert outcomes == [("loaded", 2, 3.0), ("unchanged", 2, 3.0), ("refused", 2, 3.0), ("refused", 2, 3.0), ("loaded", 2, 6.0)]


def test_a_failed_load_leaves_every_table_and_may_be_corrected(spark, small_dir, store):
    refresh(delivery(spark, small_dir, direct=[direct_sale(0)]), store, LOAD1)
    before = versions(store)
    twice = [(1, "Alba", "C1", "R1"), (1, "Brno", "C2", "R2")]
    with pytest.raises(Exception, match="dim_geography"):
        refresh(delivery(spark, small_dir, direct=[direct_sale(1)], geography=twice), store, LOAD2)
    assert versions(store) == before
    assert refresh(delivery(spark, small_dir, direct=[direct_sale(1)]), store, LOAD2).fact().count() == 2


def test_a_correction_rewrites_only_the_months_it_changes(spark, small_dir, store):
    dates = ["2020-01-05", "2020-02-05", "2020-03-05", None]
    sales = [direct_sale(i, date=d) for i, d in enumerate(dates)]
    resold = [flat_sale(7, 1001, date="2020-03-09", email="old@x.test"), flat_sale(8, 1001, date="2020-01-09")]
    refresh(delivery(spark, small_dir, direct=sales, flat=resold), store, LOAD1)
    first = {name: store.versions(layer, name)[-1] for name, layer in LAYER_OF.items()}
    # Sale 1 moves from February to January.
    changed = delivery(spark, small_dir, direct=[direct_sale(1, date="2020-01-07", amount=9.0)])
    mart = refresh(changed, store, LOAD2, only_changes=True)
    for layer, name in [("staging", "staging_direct_sales"), ("staging", "staging_transactions"), ("core", "fact_sales")]:
        assert rewritten_months(store, layer, name, first[name]) == {202001}
        assert "202002" not in store.commit_record(layer, name)["parts"]
    assert mart.fact().count() == 6
    assert {r.customer_email for r in mart.table("dim_customer").collect()} >= {"old@x.test", "e@x.test"}


def test_product_history_keeps_unbroken_periods(spark, store):
    day = lambda month: dt.date(2020, month, 1)
    products = lambda *found: spark.createDataFrame([(n, "Alba", p, i) for i, n, p in found], "name string, city string, price double, product_id string")
    history.record_catalogue(store, products(("a", "A", 1.0), ("b", "B", 1.0), ("b", "B", 0.5)), day(1))
    history.record_catalogue(store, products(("a", "A", 1.0), ("b", "B", 2.0)), day(2))
    last = products(("b", "B", 2.0), ("c", "C", None))
    made = history.record_catalogue(store, last, day(3))
    expected = [("a", 1.0, day(1), day(3)), ("b", 1.0, day(1), day(2)), ("b", 2.0, day(2), None), ("c", None, day(3), None)]
    periods = lambda df: sorted((tuple(r) for r in df.select("product_id", "price", "valid_from", "valid_to").collect()), key=repr)
    assert periods(made) == sorted(expected, key=repr)
    assert periods(history.record_catalogue(store, last, day(3))) == sorted(expected, key=repr)
    corrected = history.record_catalogue(store, products(("a", "A", 1.0), ("b", "B", 2.0)), day(3))
    assert periods(corrected) == sorted([("a", 1.0, day(1), None), *expected[1:3]], key=repr)
    with pytest.raises(history.OutdatedCatalogueError):
        history.record_catalogue(store, last, day(2))


def test_sales_are_judged_by_the_price_of_their_day(spark, small_dir, store):
    fact = refresh(delivery(spark, small_dir, direct=[direct_sale(0, amount=3.3), direct_sale(1, amount=3.3, date="2020-06-01"), direct_sale(2, date=None)]), store, LOAD1).fact()
    prices = [("P-1", "2020-01-01", 1.1), ("P-1", "2020-05-01", 2.0), ("P-1", "2020-05-01", 1.5), ("P-1", "2031-01-01", 9.0)]
    judged = history.prices_on_sale_day(fact, spark.createDataFrame(prices, "product_id string, valid_from string, price double"))
    assert {r.transaction_id: (r.valid_price, r.deviation) for r in judged.collect()} == {0: (1.1, 0.0), 1: (2.0, -2.7), 2: (None, None)}
    wrong = audits.price_mismatch_report(judged.drop("product_price").withColumnRenamed("valid_price", "product_price"))
    assert [r.transaction_id for r in wrong.collect()] == [1]


def test_tiles_of_a_large_group_count_each_pair_once(spark):
    bought = [("hot", i) for i in range(40)] + [("x", 1), ("x", 2), ("y", 2)]
    df = spark.createDataFrame(bought, "customer string, card int")
    found = {(r.card, r.other): r.groups for r in common_groups(df, "customer", "card", tile=7).collect()}
    assert found == {(a, b): 1 + ({a, b} == {1, 2}) for a in range(40) for b in range(40) if a != b}


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_names_equal_all_pairs(spark, small_dir):
    read = lambda name: spark.read.parquet(f"{small_dir}/{name}.parquet")
    known = [r[0] for r in read("products").select(folded("name")).distinct().collect()] + ["", "ab", "été", "x" * 9]
    names = [r[0] for r in read("reseller_listings").select(folded("listed_name")).dropna().distinct().limit(60).collect()] + ["a", "abcdefg", "étè", "", "x" * 13, "yyyy" + "x" * 9]
    frame = lambda values, column: spark.createDataFrame([(v,) for v in values], f"{column} string")
    found = {(r.name, r.known, r.distance) for r in near_names(frame(names, "name"), frame(known, "known")).collect()}
    assert found == {(a, b, d) for a in names for b in known if abs(len(a) - len(b)) <= 4 and (d := distance(a, b)) <= 4}
    listings = read("reseller_listings")
    matched = audits.match_reseller_listings(listings, read("products"))
    assert matched.count() == listings.count() and matched.where("distance = 0").count() > 0


def test_customers_of_any_period_from_monthly_sketches(spark):
    sales = [(f"c{i % 900}", 20200101 + 100 * (i % 3)) for i in range(5000)] + [("late", None)]
    sketches = reports.customer_sketches(spark.createDataFrame(sales, "customer_key string, bought_date_key int"))
    found = {(r.first_month, r.last_month): r.customers for r in reports.customers_in_period(sketches).collect()}
    months = ["202001", "202002", "202003"]
    for a in range(3):
        for b in range(a, 3):
            exact = len({c for c, d in sales if d and months[a] <= str(d)[:6] <= months[b]})
            assert found.pop((months[a], months[b])) == pytest.approx(exact, rel=0.05)
    assert not found
