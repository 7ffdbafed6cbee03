"""Audits of the delivered feeds: repeated deliveries, unmatched names,
email spellings, shared customers, back-filled sales and price mismatches.

These run on the sources (or the raw layer) rather than the star, because
they look for what the mart's matching rules would hide.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import parse_date
from starmart.functions.money import money_sum
from starmart.functions.text import folded, normal_email
from starmart.operators.fuzzy import near_names
from starmart.operators.relational import bounded_broadcast, union_all
from starmart.plans.raw import NESTED_CUSTOMER_FIELDS
from starmart.plans.schemas import CUSTOMER_ATTRIBUTES


def _count() -> F.Column:
    return F.count(F.lit(1))


def feed_customers(flat: DataFrame, nested: DataFrame) -> DataFrame:
    """(reseller_id, customer attributes) of every reseller sale, both feeds.

    Accepts the delivered feeds: the nested feed's customer record is read
    field by field (a null record gives null fields).
    """
    nested_cols = [F.col("customer").getField(f).alias(out) for out, f in NESTED_CUSTOMER_FIELDS.items()]
    return union_all(
        flat.select("reseller_id", *CUSTOMER_ATTRIBUTES),
        nested.select("reseller_id", *nested_cols),
    )


def collapse_reseller_customers(flat: DataFrame, nested: DataFrame) -> DataFrame:
    """One row per (reseller, exact email): the smallest non-null value of each
    attribute, column by column, and the number of sales."""
    rows = feed_customers(flat, nested)
    attrs = [c for c in CUSTOMER_ATTRIBUTES if c != "customer_email"]
    out = rows.groupBy("reseller_id", "customer_email").agg(
        *[F.min(c).alias(c) for c in attrs], _count().alias("sales")
    )
    return out.select("reseller_id", "customer_email", *attrs, "sales")


def unmatched_names_report(flat: DataFrame, nested: DataFrame, products: DataFrame, channels: DataFrame) -> DataFrame:
    """Feed product and channel names that match no master-data name exactly,
    with their row counts and whether a trim and case fold would match."""

    def unmatched(feed: DataFrame, source: str, field: str, column: str, names: DataFrame, name_col: str):
        values = feed.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(_count().alias("rows"))
        exact = bounded_broadcast(names.select(F.col(name_col).alias("value")).distinct())
        loose = bounded_broadcast(names.select(folded(name_col).alias("folded")).distinct().withColumn("near", F.lit(True)))
        misses = values.join(exact, "value", "left_anti").withColumn("folded", folded("value"))
        misses = misses.join(loose, "folded", "left")
        return misses.select(
            F.lit(source).alias("source"),
            F.lit(field).alias("field"),
            "value",
            F.col("rows").cast("bigint"),
            F.coalesce("near", F.lit(False)).alias("near_match"),
        )

    parts = []
    for feed, source in ((flat, "reseller_flat_sales"), (nested, "reseller_nested_sales")):
        parts.append(unmatched(feed, source, "product", "product_name", products, "name"))
        parts.append(unmatched(feed, source, "channel", "sales_channel", channels, "channel_name"))
    return reduce(DataFrame.unionByName, parts)


def duplicate_transactions_report(direct: DataFrame, flat: DataFrame, nested: DataFrame) -> DataFrame:
    """Sale ids delivered more than once per feed: copies and distinct versions.

    Repeated ids are found from the ids alone; only their rows are then
    grouped by every column (struct fields included, null equal to null) to
    count exact versions.  Grouping by whole rows spreads even a hugely
    repeated id over many tasks, and identical copies merge before the
    shuffle.
    """

    def report(df: DataFrame, source: str, reseller: F.Column) -> DataFrame:
        keyed = df.withColumn("__reseller", reseller.cast("bigint"))
        keys = ["__reseller", "transaction_id"]
        repeated = keyed.groupBy(*keys).agg(_count().alias("n")).where(F.col("n") > 1).select(*keys).checkpoint()
        rows = keyed.join(bounded_broadcast(repeated, 1_000_000), keys, "left_semi")
        versions = rows.groupBy(*keys, *[c for c in df.columns if c != "transaction_id"]).agg(_count().alias("n"))
        per_key = versions.groupBy(*keys).agg(F.sum("n").alias("copies"), _count().alias("versions"))
        return per_key.select(
            F.lit(source).alias("source"),
            F.col("__reseller").alias("reseller_id"),
            "transaction_id",
            F.col("copies").cast("bigint"),
            F.col("versions").cast("bigint"),
        )

    return union_all(
        report(direct, "direct_sales", F.lit(0)),
        report(flat, "reseller_flat_sales", F.col("reseller_id")),
        report(nested, "reseller_nested_sales", F.col("reseller_id")),
    )


def customer_email_variants(flat: DataFrame, nested: DataFrame) -> DataFrame:
    """Reseller customers whose email differs only in case or surrounding blanks."""
    rows = feed_customers(flat, nested).where(F.col("customer_email").isNotNull())
    spellings = rows.groupBy("reseller_id", normal_email("customer_email").alias("email"), "customer_email").agg(
        _count().alias("n")
    )
    out = spellings.groupBy("reseller_id", "email").agg(
        _count().alias("variants"), F.sum("n").alias("sales")
    )
    return out.where(F.col("variants") >= 2).select(
        "reseller_id", "email", F.col("variants").cast("bigint"), F.col("sales").cast("bigint")
    )


def reseller_customer_overlap(customers: DataFrame, flat: DataFrame, nested: DataFrame) -> DataFrame:
    """Normal emails seen at two or more sellers (0 = direct customers)."""
    direct = customers.select(
        normal_email("email").alias("email"), F.lit(0).cast("bigint").alias("seller"),
        F.lit(1).alias("direct"), F.lit(0).alias("resold"),
    )
    resold = feed_customers(flat, nested).select(
        normal_email("customer_email").alias("email"), F.col("reseller_id").alias("seller"),
        F.lit(0).alias("direct"), F.lit(1).alias("resold"),
    )
    rows = union_all(direct, resold).where(F.col("email").isNotNull())
    per_seller = rows.groupBy("email", "seller").agg(F.sum("direct").alias("d"), F.sum("resold").alias("r"))
    out = per_seller.groupBy("email").agg(
        _count().alias("sellers"), F.sum("d").alias("direct_customers"), F.sum("r").alias("reseller_sales")
    )
    return out.where(F.col("sellers") >= 2).select(
        "email",
        F.col("sellers").cast("bigint"),
        F.col("direct_customers").cast("bigint"),
        F.col("reseller_sales").cast("bigint"),
    )


def backfilled_sales_report(direct: DataFrame, flat: DataFrame, nested: DataFrame, window_start: str = "2019-01-01") -> DataFrame:
    """Rows and amount per feed and month for sales dated before ``window_start``."""
    start = F.lit(window_start).cast("date")

    def part(df: DataFrame, source: str, date_col: str, amount_col: str) -> DataFrame:
        d = parse_date(date_col)
        rows = df.select(d.alias("d"), F.col(amount_col).alias("amount")).where(F.col("d") < start)
        agg = rows.groupBy(F.date_format("d", "yyyyMM").alias("month_key")).agg(
            _count().alias("rows"), money_sum("amount").alias("amount")
        )
        return agg.select(F.lit(source).alias("source"), "month_key", F.col("rows").cast("bigint"), "amount")

    return union_all(
        part(direct, "direct_sales", "bought_date", "amount"),
        part(flat, "reseller_flat_sales", "created_date", "total_amount"),
        part(nested, "reseller_nested_sales", "created_date", "total_amount"),
    )


def price_mismatch_report(fact: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Fact rows whose amount differs from catalogue price times quantity.

    To judge sales by the price of their day, give the rows of
    ``history.prices_on_sale_day`` with ``valid_price`` as ``product_price``.
    """
    expected = (F.col("product_price") * F.col("qty")).cast("double")
    rows = fact.where(
        F.col("product_price").isNotNull() & F.col("qty").isNotNull() & F.col("total_amount").isNotNull()
    ).withColumn("expected", expected)
    rows = rows.where(F.abs(F.col("total_amount") - F.col("expected")) > tolerance)
    return rows.select(
        "sales_key", "transaction_id", "sales_agent_key", "product_key", "qty", "product_price", "total_amount", "expected"
    )


def match_reseller_listings(listings: DataFrame, products: DataFrame, most: int = 4) -> DataFrame:
    """Every listing with the product whose name is nearest to the listed one.

    Names are compared without surrounding blanks and case.  Beyond ``most``
    edits, or without a name, product and distance are null; ties go to the
    smallest product id.
    """
    catalogue = products.select(folded("name").alias("known"), "product_id").where("known is not null").groupBy("known").agg(F.min("product_id").alias("product_id"))
    named = listings.select("*", folded("listed_name").alias("name"))
    near = near_names(named.select("name").dropna().distinct(), catalogue.select("known"), most).join(catalogue, "known")
    nearest = near.groupBy("name").agg(F.min(F.struct("distance", "product_id")).alias("nearest"))
    return named.join(nearest, "name", "left").select("listing_id", "reseller_id", "listed_name", "nearest.product_id", F.col("nearest.distance").cast("int").alias("distance"))
