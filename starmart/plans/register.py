"""A register of all deliveries, refused ones included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import money_sum
from starmart.operators.relational import timestamp_literal
from starmart.plans.mart import DeliveryError, Mart, refresh
from starmart.sources.files import Sources
from starmart.sources.store import TableStore

REGISTER = ("control", "deliveries")


def _note(store: TableStore, loaded_at, outcome: str) -> None:
    """Add a delivery, with the size of the fact that readers see after it."""
    before = store.read_or_none(*REGISTER)
    number = 1 if before is None else before.count() + 1
    if store.exists("core", "fact_sales"):
        size = store.read("core", "fact_sales").agg(F.count(F.lit(1)).alias("fact_rows"), money_sum("total_amount").alias("revenue"))
    else:
        size = store.spark.range(1).select(F.lit(0).cast("bigint").alias("fact_rows"), F.lit(None).cast("double").alias("revenue"))
    row = size.select(
        F.lit(number).cast("int").alias("delivery"), timestamp_literal(loaded_at).alias("loaded_at"), F.lit(outcome).alias("outcome"), "fact_rows", "revenue"
    )
    store.publish(*REGISTER, row if before is None else before.unionByName(row))


def deliver(sources: Sources, store: TableStore, loaded_at, **options) -> Mart:
    """``refresh`` the mart and register what became of the delivery.

    The outcome is ``loaded``, ``unchanged`` or ``refused``; a refused delivery
    is registered and its error raised.  A load that fails for another reason
    is not registered, since it can be run again.
    """
    try:
        mart = refresh(sources, store, loaded_at, **options)
    except DeliveryError:
        _note(store, loaded_at, "refused")
        raise
    _note(store, loaded_at, mart.outcome)
    return mart


def registered_deliveries(store: TableStore) -> DataFrame:
    """One row per delivery: number, load time, outcome, and the fact's rows
    and revenue afterwards."""
    return store.read(*REGISTER)
