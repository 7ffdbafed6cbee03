"""Staging layer: conformed master data, customers and the three sales feeds.

Every function is a pure DataFrame transformation; the load in
``starmart.plans.mart`` decides what is read and written.  Lookups against
master data broadcast the (size-checked) dimension, so each sales feed is
conformed in one stage without shuffling the sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import date_key, parse_date
from starmart.functions.keys import surrogate_key
from starmart.functions.money import commission, money
from starmart.operators.dedup import collapse_by_min, latest_per_key
from starmart.operators.relational import lookup, union_all, union_widening
from starmart.plans.schemas import (
    CUSTOMER_ATTRIBUTES,
    STAGING_DIRECT_SALES,
    STAGING_FLAT_RESELLER_SALES,
    STAGING_NESTED_RESELLER_SALES,
    STAGING_TRANSACTIONS,
)


def staging_channels(raw_channels: DataFrame) -> DataFrame:
    """Channels keyed by their id, which also stays as the original id."""
    return raw_channels.select(
        F.col("channel_id").cast("int").alias("channel_key"),
        F.col("channel_name"),
        F.col("channel_id").cast("int").alias("original_channel_id"),
    )


def staging_resellers(raw_resellers: DataFrame) -> DataFrame:
    """The latest row per reseller id, with the id as int."""
    latest = latest_per_key(raw_resellers, ["reseller_id"], [F.col("loaded_timestamp").desc_nulls_last()])
    return latest.select(
        F.col("reseller_id").cast("int").alias("reseller_id"),
        "reseller_name",
        "commission_pct",
        "loaded_timestamp",
    )


def staging_products(raw_products: DataFrame, dim_geography: DataFrame) -> DataFrame:
    """Products with hashed keys and the geography of their city (exact name),
    one row per product id."""
    products = raw_products.select(
        surrogate_key("product_id").alias("product_key"),
        F.col("name").alias("product_name"),
        F.col("city"),
        F.col("price").alias("product_price"),
        F.col("product_id"),
        F.col("loaded_timestamp"),
    )
    products = lookup(products, dim_geography, "city", "city_name", {"geography_key": "geography_key"})
    return latest_per_key(products, ["product_id"], [F.col("loaded_timestamp").desc_nulls_last()])


def reseller_customers(raw_flat: DataFrame, raw_nested: DataFrame, count_as: str | None = None) -> DataFrame:
    """One customer per (feed, reseller, exact email) with the smallest
    non-null value of each attribute, column by column.

    All null emails of a reseller form one customer.  The feed stays part of
    the key, so a reseller that appears in both feeds yields two rows with
    one key, which the customer dimension's key check then refuses.
    """
    cols = ["reseller_id", *CUSTOMER_ATTRIBUTES]
    both = union_all(
        raw_flat.select(F.lit("flat").alias("feed"), *cols),
        raw_nested.select(F.lit("nested").alias("feed"), *cols),
    )
    attrs = [c for c in CUSTOMER_ATTRIBUTES if c != "customer_email"]
    return collapse_by_min(both, ["feed", "reseller_id", "customer_email"], attrs, count_as=count_as)


def staging_customers(
    raw_customers: DataFrame, raw_flat: DataFrame, raw_nested: DataFrame, dim_sales_agent: DataFrame
) -> DataFrame:
    """Direct customers (as delivered) plus each reseller's collapsed customers,
    with their sales agent."""
    direct = raw_customers.select(
        surrogate_key(F.lit(0), "customer_id").alias("customer_key"),
        F.col("customer_id").alias("original_customer_id"),
        F.col("first_name").alias("customer_first_name"),
        F.col("last_name").alias("customer_last_name"),
        F.col("email").alias("customer_email"),
        F.col("phone_number").alias("customer_phone"),
        F.col("address").alias("customer_address"),
        F.col("city").alias("customer_city"),
        F.col("country").alias("customer_country"),
        F.col("postal_code").alias("customer_postal_code"),
        F.lit(0).cast("bigint").alias("reseller_id"),
    )
    resold = reseller_customers(raw_flat, raw_nested).select(
        surrogate_key("reseller_id", "customer_email").alias("customer_key"),
        F.lit(None).cast("bigint").alias("original_customer_id"),
        *CUSTOMER_ATTRIBUTES,
        F.col("reseller_id"),
    )
    customers = union_all(direct, resold)
    return lookup(
        customers, dim_sales_agent, "reseller_id", "original_reseller_id", {"sales_agent_key": "sales_agent_key"}
    )


def staging_direct_sales(raw_direct: DataFrame, dim_product: DataFrame, dim_channel: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Direct sales in the common sales shape.

    Product and channel are found by id.  The customer key is hashed from the
    id alone, so unknown customers keep a key.  Amounts stay unrounded and
    there is no commission.  ``keep`` names raw columns to pass on as well.
    """
    sales = raw_direct.select(
        surrogate_key(F.lit(0), "customer_id").alias("customer_key"),
        "transaction_id",
        "product_id",
        "channel_id",
        F.lit(0).cast("bigint").alias("reseller_id"),
        date_key(parse_date("bought_date")).alias("bought_date_key"),
        F.col("amount").alias("total_amount"),
        F.col("qty").cast("int").alias("qty"),
        "loaded_timestamp",
        *keep,
    )
    sales = lookup(
        sales,
        dim_product,
        "product_id",
        "original_product_id",
        {"product_key": "product_key", "product_price": "product_price", "geography_key": "geography_key"},
    )
    sales = lookup(sales, dim_channel, "channel_id", "channel_key", {"channel_key": "channel_key"})
    return sales.select(
        *[
            F.lit(None).cast("double").alias(c) if c in ("commissionpaid", "commissionpct") else F.col(c)
            for c in [*STAGING_DIRECT_SALES.fieldNames(), *keep]
        ]
    )


def staging_reseller_sales(
    raw_feed: DataFrame,
    dim_product: DataFrame,
    dim_channel: DataFrame,
    dim_sales_agent: DataFrame,
    quantity: str,
    nested: bool,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """A reseller feed in the common sales shape.

    Product and channel are matched on their exact names (case and blanks
    count).  Money is rounded to 3 decimals and the commission is the
    reseller's rate times the rounded amount.  ``quantity`` names the feed's
    quantity column; the nested feed also keeps its product name and created
    date.  ``keep`` names raw columns to pass on as well.
    """
    sales = raw_feed.select(
        surrogate_key("reseller_id", "customer_email").alias("customer_key"),
        "transaction_id",
        "product_name",
        "sales_channel",
        "reseller_id",
        date_key(parse_date("created_date")).alias("bought_date_key"),
        money("total_amount").alias("total_amount"),
        F.col(quantity).cast("int").alias("quantity"),
        "loaded_timestamp",
        "created_date",
        *keep,
    )
    # A name may belong to several products; a sale takes the first by key.
    sales = lookup(
        sales,
        latest_per_key(dim_product, ["product_name"], [F.col("product_key")]),
        "product_name",
        "product_name",
        {"product_key": "product_key", "catalogue_price": "product_price", "geography_key": "geography_key"},
    )
    channels = latest_per_key(dim_channel, ["channel_name"], [F.col("channel_key")])
    sales = lookup(sales, channels, "sales_channel", "channel_name", {"channel_key": "channel_key"})
    sales = lookup(sales, dim_sales_agent, "reseller_id", "original_reseller_id", {"commissionpct": "commission_pct"})
    sales = sales.withColumn("product_price", money("catalogue_price")).withColumn(
        "commissionpaid", commission("commissionpct", "total_amount")
    )
    schema = STAGING_NESTED_RESELLER_SALES if nested else STAGING_FLAT_RESELLER_SALES
    return sales.select(*schema.fieldNames(), *keep)


def staging_transactions(*feeds: DataFrame) -> DataFrame:
    """Conformed feeds stacked in one 13-column shape: quantity becomes qty and
    decimal money becomes double."""
    return union_widening(STAGING_TRANSACTIONS, *[feed.withColumnRenamed("quantity", "qty") for feed in feeds])
