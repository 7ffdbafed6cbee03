import datetime as dt
import decimal

from pyspark.sql import functions as F

from starmart.functions.dates import calendar_columns, date_key
from starmart.functions.keys import surrogate_key
from starmart.functions.money import commission, money, money_sum
from starmart.functions.text import normal_email


def test_surrogate_key_known_values(spark):
    row = spark.range(1).select(
        surrogate_key(F.lit(0), F.lit(1)).alias("a"),
        surrogate_key(F.lit(1001), F.lit(0)).alias("b"),
        surrogate_key(F.lit(None).cast("bigint"), F.lit(7)).alias("c"),
    ).first()
    assert row.a == "c2eb282156233b5d827219971c8b04c2"
    assert row.b == "9bbb6c1690d1725a1cb790aedfa3cb74"
    assert row.c == "4b7c1eb1692ef6e26481d87a2e0f1a11"


def test_surrogate_key_separator_is_not_escaped(spark):
    row = spark.range(1).select(
        surrogate_key(F.lit("a-b"), F.lit("c")).alias("x"), surrogate_key(F.lit("a"), F.lit("b-c")).alias("y")
    ).first()
    assert row.x == row.y


def test_date_key(spark):
    df = spark.createDataFrame([("2021-01-03",), (None,)], "d string")
    assert [r.k for r in df.select(date_key(F.col("d")).alias("k")).collect()] == [20210103, None]


def test_calendar_example_day(spark):
    d = F.lit(dt.date(2021, 1, 3))
    row = spark.range(1).select(*calendar_columns(d)).first().asDict()
    assert row == {
        "date_key": 20210103,
        "date_value": dt.date(2021, 1, 3),
        "day_of_year": 3,
        "week_key": 202053,
        "week_of_year": 53,
        "day_of_week": 0,
        "iso_day_of_week": 7,
        "day_name": "Sunday",
        "first_day_of_week": dt.date(2020, 12, 28),
        "last_day_of_week": dt.date(2021, 1, 3),
        "month_key": "202101",
        "month_of_year": 1,
        "day_of_month": 3,
        "month_name_short": "Jan",
        "month_name": "January",
        "first_day_of_month": dt.date(2021, 1, 1),
        "last_day_of_month": dt.date(2021, 1, 31),
        "quarter_key": 20211,
        "quarter_of_year": 1,
        "day_of_quarter": 3,
        "quarter_desc_short": "Q1",
        "quarter_desc": "Quarter 1",
        "first_day_of_quarter": dt.date(2021, 1, 1),
        "last_day_of_quarter": dt.date(2021, 3, 31),
        "year_key": 2021,
        "first_day_of_year": dt.date(2021, 1, 1),
        "last_day_of_year": dt.date(2021, 12, 31),
        "ordinal_weekday_of_month": 1,
    }


def test_ordinal_weekday_counts_occurrences(spark):
    # 2021-01-19 is the third Tuesday of January 2021.
    row = spark.range(1).select(*calendar_columns(F.lit(dt.date(2021, 1, 19)))).first()
    assert row.ordinal_weekday_of_month == 3


def test_reseller_money_rounds_and_direct_does_not(spark):
    # 1.1 x 3 sold directly keeps the double; a reseller amount is rounded.
    df = spark.createDataFrame([(1.1 * 3, 0.15)], "amount double, rate double")
    row = df.select(
        "amount", money("amount").alias("m"), commission("rate", "amount").alias("c")
    ).first()
    assert row.amount == 3.3000000000000003
    assert row.m == decimal.Decimal("3.300")
    assert row.c == 0.15 * 3.3


def test_money_sum_is_exact_and_null_when_empty(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (None,)], "x double")
    assert df.agg(money_sum("x").alias("s")).first().s == 0.3
    empty = spark.createDataFrame([(None,)], "x double")
    assert empty.agg(money_sum("x").alias("s")).first().s is None


def test_normal_email(spark):
    df = spark.createDataFrame([(" Ann@X.test ",), (None,)], "e string")
    assert [r.n for r in df.select(normal_email("e").alias("n")).collect()] == ["ann@x.test", None]
