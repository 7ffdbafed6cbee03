"""Sales that fail the mart's row checks, kept out of the fact with the reasons.

The quarantine holds what was delivered for each such sale, but nothing about
its customer.  Every load checks all stored sales again, so one that corrected
master data mend leaves the quarantine and enters the fact.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.relational import lookup

QUARANTINE = ("core", "quarantined_sales")
# Column that carries a sale's delivered values through staging.
DELIVERED = "delivered"
REQUIRED = ["channel_key", "bought_date_key", "customer_key", "geography_key", "product_key", "qty", "total_amount"]


def faults() -> Column:
    """Names of the row checks that a fact row fails, sorted; repeats are no fault."""
    agent, rate = F.col("sales_agent_key"), F.col("commissionpct")
    checks = {
        "amount_not_positive": F.col("total_amount") <= 0,
        "commission": ((agent == 0) & rate.isNotNull()) | ((agent != 0) & rate.isNull()),
        **{f"null_{c}": F.col(c).isNull() for c in sorted(REQUIRED)},
    }
    return F.array_compact(F.array(*[F.when(failed, F.lit(name)) for name, failed in checks.items()]))


def as_delivered(source: str, raw: DataFrame) -> DataFrame:
    """Raw sales with the values that the checks depend on as one more column."""
    if source == "direct_sales":
        product, channel, sold, amount = "product_id", "channel_id", "bought_date", "amount"
    else:
        product, channel, sold, amount = "product_name", "sales_channel", "created_date", "total_amount"
    quantity = "quantity" if source == "reseller_flat_sales" else "qty"
    values = F.struct(
        F.col(product).cast("string").alias("product"),
        F.col(channel).cast("string").alias("channel"),
        F.col(sold).cast("string").alias("sale_date"),
        F.col(amount).cast("double").alias("amount"),
        F.col(quantity).cast("bigint").alias("units"),
    )
    return raw.withColumn(DELIVERED, values)


def faulty_sales(source: str, staged: DataFrame, dim_sales_agent: DataFrame) -> DataFrame:
    """The staged sales of ``source`` that fail a check, one row each."""
    sales = staged.withColumnRenamed("quantity", "qty")
    sales = lookup(sales, dim_sales_agent, "reseller_id", "original_reseller_id", {"sales_agent_key": "sales_agent_key"})
    checked = sales.select(F.lit(source).alias("source"), "reseller_id", "transaction_id", f"{DELIVERED}.*", faults().alias("reasons"))
    return checked.where(F.size("reasons") > 0)


def with_release(before: DataFrame, now: DataFrame) -> DataFrame:
    """An earlier quarantine, telling which of its sales have left it since.

    Sales delivered with the same values pass or fail together, so they are
    found by these values; nulls match.
    """
    values = [c for c in before.columns if c != "reasons"]
    still = now.select(*[F.col(c).alias(f"__{c}") for c in values], F.lit(True).alias("__held")).distinct()
    found = before.join(still, reduce(and_, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in values]), "left")
    return found.select(*before.columns, F.col("__held").isNull().alias("released"))
