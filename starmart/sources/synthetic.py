"""Synthetic deliveries of the mart's eight sources, generated with Spark.

Every value is drawn from a hash of (seed, column, row id), so a table is the
same however Spark partitions the work, and rows are generated in parallel
from ``spark.range``.  Word lists are small and invented; city, country and
person names are built from syllables by rule.  Product names are unique by
construction: each product id maps to a distinct (format, city, phrase)
combination through a bijection.

Distributions: direct sales draw a product, a quantity of 1-5, a uniform
channel, a customer id from 1 and a day from 2019-01-01 up to, but excluding,
2021-01-31; amounts are price times quantity, unrounded.  Reseller feeds draw
quantities of 1-6 and channels in-store, web and mobile app at 1:3:3; each
reseller's transaction ids count from 0.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.relational import bounded_broadcast
from starmart.sources.files import SOURCE_SCHEMAS

# Channel names and ids the mart expects.
CHANNELS = [("in-store", 1), ("web", 2), ("mobile app", 3)]
# Reseller weights of in-store, web and mobile app.
RESELLER_CHANNEL_WEIGHTS = [("in-store", 1), ("web", 3), ("mobile app", 3)]
FLAT_RESELLERS = [1001, 1002]
NESTED_RESELLERS = [1003, 1004]

SALES_START = dt.date(2019, 1, 1)
SALES_END = dt.date(2021, 1, 31)

# Invented word lists.
SYLLABLES = ["bro", "vel", "tas", "mar", "zen", "quo", "lin", "dor", "pel", "rav", "sto", "kel"]
FORMATS = ["A5", "A6", "DL", "Mini 9x9", "Square 15x15", "Panorama 10x21"]
ADJECTIVES = ["Hidden", "Misty", "Ancient", "Evening", "Blue", "Painted", "Silver", "Old", "Little", "Crimson", "Quiet"]
NOUNS = ["Fountain", "Garden", "Market", "Alley", "Cathedral", "Tower", "River", "Rooftops", "Orchard", "Harbour", "Bridge"]
REGIONS = ["Northern Reach", "Central Plains", "Southern Isles", "Western Coast", "Eastern March"]
STREETS = ["Street", "Road", "Way", "Lane", "Square"]
MAIL_DOMAINS = ["postbox.example", "quickmail.test", "courier.example", "mymail.invalid"]


def _names(count: int, parts: int, suffix: str = "") -> list[str]:
    """``count`` distinct capitalised names made of ``parts`` syllables."""
    out = []
    n = len(SYLLABLES)
    for i in range(count):
        word, k = "", i
        for _ in range(parts):
            word += SYLLABLES[k % n]
            k //= n
        out.append(word.capitalize() + suffix)
    return out


CITIES = _names(100, 2)
COUNTRIES = _names(25, 2, "land")
FIRST_NAMES = _names(60, 2)
LAST_NAMES = _names(90, 3)


def draw(seed: int, tag: str, key: Column = None) -> Column:
    """A non-negative pseudo-random long for (seed, tag, row id)."""
    key = F.col("id") if key is None else key
    return F.xxhash64(F.lit(seed), F.lit(tag), key).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def pick(seed: int, tag: str, n: int, key: Column = None) -> Column:
    """A uniform integer in ``[0, n)``."""
    return F.pmod(draw(seed, tag, key), F.lit(n)).cast("int")


def choose(seed: int, tag: str, values: list, key: Column = None) -> Column:
    """One of ``values``, uniformly."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), pick(seed, tag, len(values), key) + 1)


def weighted_choice(seed: int, tag: str, weighted: list[tuple[str, int]], key: Column = None) -> Column:
    """One value of ``(value, weight)`` pairs with probability proportional to its weight."""
    expanded = [v for v, w in weighted for _ in range(w)]
    return choose(seed, tag, expanded, key)


def random_date(seed: int, tag: str, start: dt.date = SALES_START, end: dt.date = SALES_END, key: Column = None) -> Column:
    """A uniform day in ``[start, end)``."""
    return F.date_add(F.lit(start), pick(seed, tag, (end - start).days, key))


def products(spark: SparkSession, n: int = 500, seed: int = 1) -> DataFrame:
    """The catalogue: unique names ``<format> - <city> - <phrase>``, prices of
    1.5-4.4 in steps of 0.1 and ids ``PROD-<4 digits>-<first 3 letters of the city>``."""
    combos = len(FORMATS) * len(CITIES) * len(ADJECTIVES) * len(NOUNS)
    if n > combos:
        raise ValueError(f"at most {combos} distinct products")
    # 7919 is prime and does not divide the number of combinations, so this is a bijection.
    k = F.pmod(F.col("id") * 7919 + F.lit(seed % combos), F.lit(combos))
    fmt = F.element_at(F.array(*map(F.lit, FORMATS)), (k % len(FORMATS) + 1).cast("int"))
    city = F.element_at(F.array(*map(F.lit, CITIES)), (F.floor(k / len(FORMATS)) % len(CITIES) + 1).cast("int"))
    rest = F.floor(k / (len(FORMATS) * len(CITIES)))
    phrase = F.concat_ws(
        " ",
        F.element_at(F.array(*map(F.lit, ADJECTIVES)), (rest % len(ADJECTIVES) + 1).cast("int")),
        F.element_at(F.array(*map(F.lit, NOUNS)), (F.floor(rest / len(ADJECTIVES)) + 1).cast("int")),
    )
    df = spark.range(n).select(
        "id", fmt.alias("fmt"), city.alias("city"), phrase.alias("phrase"),
        ((F.lit(15) + pick(seed, "price", 30)) / 10.0).alias("price"),
    )
    return df.select(
        F.concat_ws(" - ", "fmt", "city", "phrase").alias("name"),
        "city",
        "price",
        F.format_string("PROD-%04d-%s", F.col("id"), F.upper(F.substring("city", 1, 3))).alias("product_id"),
    )


def _person(seed: int, prefix: str = "") -> dict[str, Column]:
    first = choose(seed, prefix + "first", FIRST_NAMES)
    last = choose(seed, prefix + "last", LAST_NAMES)
    return {
        "first": first,
        "last": last,
        "email": F.concat(first, F.lit("."), last, F.lit("@"), choose(seed, prefix + "domain", MAIL_DOMAINS)),
        "phone": F.format_string("0%03d-%03d-%04d", pick(seed, prefix + "p1", 1000), pick(seed, prefix + "p2", 1000), pick(seed, prefix + "p3", 10000)),
        "address": F.concat_ws(" ", (pick(seed, prefix + "no", 400) + 1).cast("string"), choose(seed, prefix + "street", CITIES), choose(seed, prefix + "kind", STREETS)),
        "city": choose(seed, prefix + "city", CITIES),
        "country": choose(seed, prefix + "country", COUNTRIES),
        "postal": F.format_string("%05d", pick(seed, prefix + "postal", 100000)),
    }


def customers(spark: SparkSession, n: int = 100_000, seed: int = 1) -> DataFrame:
    p = _person(seed, "c")
    return spark.range(n).select(
        F.col("id").alias("customer_id"),
        p["first"].alias("first_name"), p["last"].alias("last_name"), p["email"].alias("email"),
        p["phone"].alias("phone_number"), p["address"].alias("address"), p["city"].alias("city"),
        p["country"].alias("country"), p["postal"].alias("postal_code"),
    )


def _with_product(sales: DataFrame, catalogue: DataFrame, seed: int, n_products: int) -> DataFrame:
    """Attach a uniformly drawn product of a generated catalogue (numbered
    by its id), through a size-checked broadcast join."""
    indexed = catalogue.select(
        F.regexp_extract("product_id", r"^PROD-(\d+)-", 1).cast("int").alias("pidx"),
        "name", "city", "price", "product_id",
    )
    sales = sales.withColumn("pidx", pick(seed, "product", n_products))
    return sales.join(bounded_broadcast(indexed, 1_000_000), "pidx", "left")


def direct_sales(spark: SparkSession, catalogue: DataFrame, n: int = 1_000_000, n_customers: int = 100_000, seed: int = 1) -> DataFrame:
    n_products = catalogue.count()
    qty = pick(seed, "qty", 5) + 1
    sales = spark.range(n).select("id", qty.cast("bigint").alias("qty"))
    sales = _with_product(sales, catalogue, seed, n_products)
    return sales.select(
        F.col("id").alias("transaction_id"),
        (pick(seed, "customer", max(n_customers - 1, 1)) + 1).cast("bigint").alias("customer_id"),
        "product_id",
        (F.col("price") * F.col("qty")).alias("amount"),
        "qty",
        (pick(seed, "channel", 3) + 1).cast("bigint").alias("channel_id"),
        F.date_format(random_date(seed, "date"), "yyyy-MM-dd").alias("bought_date"),
    ).select(*SOURCE_SCHEMAS["direct_sales"].fieldNames())


def _reseller_rows(spark: SparkSession, catalogue: DataFrame, resellers: list[int], n: int, seed: int) -> DataFrame:
    n_products = catalogue.count()
    rows = spark.range(n * len(resellers)).select(
        "id",
        F.element_at(F.array(*map(F.lit, resellers)), (F.floor(F.col("id") / n) + 1).cast("int")).cast("bigint").alias("reseller_id"),
        (F.col("id") % n).cast("bigint").alias("transaction_id"),
        (pick(seed, "rqty", 6) + 1).cast("bigint").alias("q"),
        weighted_choice(seed, "rchannel", RESELLER_CHANNEL_WEIGHTS).alias("sales_channel"),
        random_date(seed, "rdate").alias("d"),
    )
    return _with_product(rows, catalogue, seed, n_products)


def flat_feed(spark: SparkSession, catalogue: DataFrame, n: int = 50_000, seed: int = 1) -> DataFrame:
    """``n`` sales for each flat-feed reseller; the customer is drawn per sale."""
    rows = _reseller_rows(spark, catalogue, FLAT_RESELLERS, n, seed)
    p = _person(seed, "f")
    return rows.select(
        F.col("name").alias("product_name"),
        F.col("q").alias("quantity"),
        (F.col("q") * F.col("price")).alias("total_amount"),
        "sales_channel",
        p["first"].alias("customer_first_name"), p["last"].alias("customer_last_name"),
        p["email"].alias("customer_email"), p["phone"].alias("customer_phone"),
        p["address"].alias("customer_address"), p["city"].alias("customer_city"),
        p["country"].alias("customer_country"), p["postal"].alias("customer_postal_code"),
        F.col("city").alias("series_city"),
        F.date_format("d", "yyyy-MM-dd").alias("created_date"),
        "reseller_id",
        "transaction_id",
    )


def nested_feed(spark: SparkSession, catalogue: DataFrame, n: int = 50_000, seed: int = 1) -> DataFrame:
    """``n`` sales for each nested-feed reseller, with a customer record and
    the sale day in two formats."""
    rows = _reseller_rows(spark, catalogue, NESTED_RESELLERS, n, seed + 1)
    p = _person(seed, "n")
    compact = F.date_format("d", "yyyyMMdd")
    return rows.select(
        compact.alias("sale_date"),
        "reseller_id",
        F.col("name").alias("product_name"),
        F.col("q").alias("qty"),
        (F.col("q") * F.col("price")).alias("total_amount"),
        "sales_channel",
        F.struct(
            p["first"].alias("firstname"), p["last"].alias("lastname"), p["email"].alias("email"),
            p["phone"].alias("phone"), p["address"].alias("address"), p["city"].alias("city"),
            p["country"].alias("country"), p["postal"].alias("postal"),
        ).alias("customer"),
        compact.alias("date_created"),
        F.col("city").alias("series_city"),
        F.date_format("d", "yyyy-MM-dd").alias("created_date"),
        "transaction_id",
    )


def master_data(spark: SparkSession, seed: int = 1) -> dict[str, DataFrame]:
    """Channels, resellers with drawn commission rates, and the geography of
    the generated cities."""
    names = {1001: "Brovel Card Company", 1002: "Tasmar Print House", 1003: "Zenquo Postcards", 1004: "Lindor Press"}
    return {
        "channels": spark.createDataFrame(CHANNELS, SOURCE_SCHEMAS["channels"]),
        "resellers": spark.createDataFrame(
            [(i, name, random.Random(f"{seed} {i}").randint(5, 25) / 100) for i, name in names.items()], SOURCE_SCHEMAS["resellers"]
        ),
        "geography": spark.createDataFrame(
            [(i + 1, c, COUNTRIES[i % len(COUNTRIES)], REGIONS[i % len(REGIONS)]) for i, c in enumerate(CITIES)],
            SOURCE_SCHEMAS["geography"],
        ),
    }


def delivery(
    spark: SparkSession,
    n_direct: int = 1_000_000,
    n_per_reseller: int = 50_000,
    n_customers: int = 100_000,
    n_products: int = 500,
    seed: int = 1,
) -> dict[str, DataFrame]:
    """All eight sources of one synthetic delivery."""
    catalogue = products(spark, n_products, seed)
    out = dict(master_data(spark))
    out["products"] = catalogue
    out["customers"] = customers(spark, n_customers, seed)
    out["direct_sales"] = direct_sales(spark, catalogue, n_direct, n_customers, seed)
    out["reseller_flat_sales"] = flat_feed(spark, catalogue, n_per_reseller, seed)
    out["reseller_nested_sales"] = nested_feed(spark, catalogue, n_per_reseller, seed)
    return out


def write_sources(spark: SparkSession, root: str, scale: float = 1.0, seed: int = 1) -> None:
    """Write a delivery as ``<root>/<name>.parquet``; ``scale`` 1 is one million
    direct sales, 50,000 sales per reseller and 100,000 customers."""
    frames = delivery(
        spark,
        n_direct=max(1, int(1_000_000 * scale)),
        n_per_reseller=max(1, int(50_000 * scale)),
        n_customers=max(2, int(100_000 * scale)),
        seed=seed,
    )
    for name, df in frames.items():
        df.select(*SOURCE_SCHEMAS[name].fieldNames()).write.mode("errorifexists").parquet(f"{root.rstrip('/')}/{name}.parquet")
