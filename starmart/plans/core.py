"""Core layer: the six dimensions and the sales fact."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.keys import surrogate_key
from starmart.operators.contracts import enforce_contract
from starmart.operators.relational import add_member, bounded_broadcast, lookup
from starmart.operators.bitmaps import bitmap_of, flag_possible
from starmart.plans.schemas import (
    DIM_CHANNEL,
    DIM_CUSTOMER,
    DIM_GEOGRAPHY,
    DIM_PRODUCT,
    DIM_SALES_AGENT,
    FACT_SALES,
)
from starmart.sources.store import gathered_by, stored

# The sales agent standing for direct sales: key 0 and no commission rate.
DIRECT_SALES_AGENT = {
    "sales_agent_key": 0,
    "reseller_name": "Direct Sales",
    "original_reseller_id": 0,
    "commission_pct": None,
}


def dim_geography(raw_geography: DataFrame) -> DataFrame:
    """Cities as delivered, trailing blanks and non-ASCII letters kept."""
    df = raw_geography.select(
        F.col("id").cast("int").alias("geography_key"),
        F.col("countryname").alias("country_name"),
        F.col("cityname").alias("city_name"),
        F.col("regionname").alias("region_name"),
    )
    return enforce_contract(df, DIM_GEOGRAPHY, "dim_geography")


def dim_channel(staged_channels: DataFrame) -> DataFrame:
    """Channels keyed by their id; a repeated id is refused at publish."""
    return enforce_contract(staged_channels, DIM_CHANNEL, "dim_channel")


def dim_sales_agent(staged_resellers: DataFrame) -> DataFrame:
    """Resellers keyed by their own id, plus the direct-sales member."""
    agents = staged_resellers.select(
        F.col("reseller_id").cast("int").alias("sales_agent_key"),
        "reseller_name",
        F.col("reseller_id").cast("int").alias("original_reseller_id"),
        "commission_pct",
    )
    return enforce_contract(add_member(agents, DIRECT_SALES_AGENT), DIM_SALES_AGENT, "dim_sales_agent")


def dim_product(staged_products: DataFrame) -> DataFrame:
    """Products with hashed keys, their city's geography and catalogue price."""
    df = staged_products.select(
        "product_key",
        "product_name",
        "geography_key",
        F.col("product_id").alias("original_product_id"),
        "product_price",
    )
    return enforce_contract(df, DIM_PRODUCT, "dim_product")


def dim_customer(staged_customers: DataFrame) -> DataFrame:
    """Direct and reseller customers in contract order."""
    return enforce_contract(staged_customers.select(*DIM_CUSTOMER.fieldNames()), DIM_CUSTOMER, "dim_customer")


def fact_sales(staged_transactions: DataFrame, dim_sales_agent: DataFrame) -> DataFrame:
    """One row per staged sale, keyed by (sales agent, transaction id).

    An unlisted reseller has no agent; its key hashes the null marker.
    """
    df = lookup(
        staged_transactions,
        dim_sales_agent,
        "reseller_id",
        "original_reseller_id",
        {"sales_agent_key": "sales_agent_key"},
    )
    df = df.withColumn("sales_key", surrogate_key("sales_agent_key", "transaction_id"))
    return enforce_contract(df.select(*FACT_SALES.fieldNames()), FACT_SALES, "fact_sales")


def with_direct_sales_keys(staged_direct: DataFrame) -> DataFrame:
    """Staged direct sales with the keys that ``fact_sales`` gives them."""
    agent = F.lit(DIRECT_SALES_AGENT["sales_agent_key"]).cast("int")
    return staged_direct.withColumns({"sales_agent_key": agent, "sales_key": surrogate_key(agent, "transaction_id")})


def with_sale_month(fact: DataFrame) -> DataFrame:
    """The fact with ``sale_month`` (yyyyMM integer, null when undated)."""
    return fact.withColumn("sale_month", F.floor(F.col("bought_date_key") / 100).cast("int"))


def write_fact_by_month(store, fact: DataFrame, name: str = "fact_sales_by_month", gathered: bool = False) -> DataFrame:
    """Publish the fact partitioned by sale month and return it read back.

    Each month is one folder, so a month's readers touch that folder only.
    The whole table is written as a new version, so a sale that a correction
    moved to another month leaves no copy in its old month.  ``gathered`` says
    that ``fact`` is read from files of one month each.
    """
    return store.publish("core", name, with_sale_month(fact), partition_by=["sale_month"], gathered=gathered)


def latest_versions(sales: DataFrame, arrivals: DataFrame) -> DataFrame:
    """One row per sale of a staged feed: of its version that arrived last.

    Rows that share ``reseller_id`` and ``transaction_id`` are one sale, those
    with the same ``qty`` too one version.  A version arrived when ``arrivals``
    (the same columns and ``arrived_at``) first lists it, so a late replay of
    an old version does not win; versions that are not listed count as the
    oldest.  Of equally late rows the one whose columns sort last stays.  Only
    sales delivered more than once are compared, and of these alone whole rows
    are shuffled: a bitmap of fixed size tells most others apart.  Each task
    holds few sale months if that is so for ``sales``.
    """
    keys = ["reseller_id", "transaction_id"]
    same = lambda a, b, columns: reduce(and_, [a[c].eqNullSafe(b[c]) for c in columns])
    several = stored(sales.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*keys), "repeated-sales")
    flagged = flag_possible(sales, bitmap_of(several, *keys), *keys)
    several = bounded_broadcast(several)
    unclear = flagged.where("possible").select(*sales.columns)
    falsely = unclear.join(several, same(unclear, several, keys), "left_anti")
    again = unclear.join(several, same(unclear, several, keys), "left_semi")
    logged = arrivals.join(several, same(arrivals, several, keys), "left_semi").groupBy(*keys, "qty").agg(F.min("arrived_at").alias("arrived_at"))
    again = again.join(logged, same(again, logged, [*keys, "qty"]), "left").select(again["*"], "arrived_at")
    rank = ["arrived_at", *[c for c in FACT_SALES.fieldNames() if c in sales.columns], *[c for c in sales.columns if c not in FACT_SALES.fieldNames()]]
    latest = again.groupBy(*keys).agg(F.max(F.struct(*rank)).alias("latest")).select("latest.*")
    moved = gathered_by(falsely.unionByName(latest.select(*sales.columns)), F.floor(F.col("bought_date_key") / 100))
    return flagged.where("not possible").select(*sales.columns).unionByName(moved)
