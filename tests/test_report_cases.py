"""Reports and the forecast over a few rows, with results worked out by hand."""

import pytest

from starmart.plans import reports
from starmart.sources.files import SOURCE_SCHEMAS, read_seed


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_delays_count_a_sale_once_with_its_first_arrival(spark):
    sales = spark.createDataFrame(
        [(1, "2020-01-10"), (1, "2020-01-12"), (2, "2020-01-10"), (3, "2020-01-31"), (4, "2020-01-01"), (5, None), (None, "2020-02-01")],
        "id long, day string",
    )
    log = [(1, "2020-01-11 23:59:59"), (1, "2020-03-01 00:00:00"), (2, "2020-01-14 00:00:00"), (3, "2020-01-30 08:00:00"), (None, "2020-02-03 01:00:00"), (9, "2020-01-01 00:00:00")]
    arrivals = spark.createDataFrame(log, "id long, arrived_at string")
    got = rows(reports.delivery_delays(sales, arrivals, ["id"], "day"))
    assert got == {("202001", 4, 1, 4 / 3, 1, 4, 4), ("202002", 1, 0, 2.0, 2, 2, 2), (None, 1, 1, None, None, None, None)}


def test_revenue_by_where_customers_live_keeps_unknown_ones(spark):
    fact = spark.createDataFrame(
        [("a", 1, 2, 3.5), ("a", 1, 2, 3.5), ("b", 9, -1, -1.0), (None, None, 1, 2.0)], "customer_key string, geography_key int, qty int, total_amount double"
    )
    customers = spark.createDataFrame([("a", "Chile"), ("c", "Peru")], "customer_key string, customer_country string")
    cities = spark.createDataFrame([(1, "Japan")], "geography_key int, country_name string")
    got = rows(reports.customer_geography_revenue(fact, customers, cities))
    assert got == {("Chile", "Japan", 2, 4, 7.0), (None, None, 2, 0, 1.0)}


def test_seed_keeps_blanks_and_quotes_and_refuses_malformed_rows(spark, tmp_path):
    head = "id,cityname,countryname,regionname\n"
    good, short, long, text = (tmp_path / n for n in ("good.csv", "short.csv", "long.csv", "text.csv"))
    good.write_text(head + '1,"Côte, ""A""\nB ",X,\n', encoding="utf-8")
    short.write_text(head + "1,A,B\n")
    long.write_text(head + "1,A,B,C,D\n")
    text.write_text(head + "one,A,B,C\n")
    schema = SOURCE_SCHEMAS["geography"]
    assert rows(read_seed(spark, str(good), schema)) == {(1, 'Côte, "A"\nB ', "X", None)}
    for bad in (short, long, text):
        with pytest.raises(Exception, match="(?i)malformed"):
            read_seed(spark, str(bad), schema).collect()
