"""The catalogue over time: which name, city and price a product had when."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import date_from_key
from starmart.functions.keys import surrogate_key
from starmart.operators.dedup import latest_per_key
from starmart.operators.relational import lookup
from starmart.sources.store import TableStore

HISTORY = ("core", "product_history")
VALUES = ["product_name", "city", "price"]


class OutdatedCatalogueError(ValueError):
    """A catalogue is older than the last one that the history holds."""


def catalogue(products: DataFrame) -> DataFrame:
    """One row per product id: of differing rows the dearest, then the one
    whose name and city sort last."""
    named = products.select("product_id", F.col("name").alias("product_name"), "city", "price")
    return latest_per_key(named, ["product_id"], [F.col(c).desc_nulls_last() for c in ("price", "product_name", "city")])


def with_catalogue(history: DataFrame, products: DataFrame, day: dt.date) -> DataFrame:
    """``history`` after the catalogue delivered on ``day``.

    A product whose values changed, or that is missing, has its open period
    closed on that day; new values open a period.  Unchanged products keep
    theirs, so the same catalogue again changes nothing.  A second, different
    catalogue of one day replaces the first.  Products match on their id, a
    null id too.
    """
    today = F.lit(day).cast("date")
    # What a first catalogue of this day had closed is open again.
    stored = history.where(F.col("valid_from") < today).withColumn("valid_to", F.when(F.col("valid_to") < today, F.col("valid_to")))
    new = catalogue(products).select("product_id", F.struct(*VALUES).alias("new"))
    old = stored.where("valid_to is null").select(F.col("product_id").alias("old_id"), F.struct(*VALUES).alias("old"), "valid_from")
    both = new.join(old, new["product_id"].eqNullSafe(old["old_id"]), "full")
    both = both.withColumn("id", F.when(F.col("new").isNull(), F.col("old_id")).otherwise(F.col("product_id")))
    same = F.coalesce(F.col("new").eqNullSafe(F.col("old")), F.lit(False))
    period = lambda values, start, end: F.struct(*[F.col(f"{values}.{c}").alias(c) for c in VALUES], start.alias("valid_from"), end.cast("date").alias("valid_to"))
    closed = F.when(F.col("old").isNotNull(), period("old", F.col("valid_from"), F.when(~same, today)))
    opened = F.when(F.col("new").isNotNull() & ~same, period("new", today, F.lit(None)))
    current = both.select(F.col("id").alias("product_id"), F.inline(F.array_compact(F.array(closed, opened))))
    return stored.where("valid_to is not null").unionByName(current)


def record_catalogue(store: TableStore, products: DataFrame, day: dt.date) -> DataFrame:
    """Update the stored history with the catalogue delivered on ``day``."""
    before = store.read_or_none(*HISTORY)
    if before is None:
        schema = catalogue(products).withColumns({"valid_from": F.lit(day), "valid_to": F.lit(None).cast("date")}).schema
        before = store.spark.createDataFrame([], schema)
    else:
        last = dt.date.fromisoformat(store.commit_record(*HISTORY)["meta"]["delivered"])
        if day < last:
            raise OutdatedCatalogueError(f"the catalogue of {day} is older than that of {last}")
    return store.publish(*HISTORY, with_catalogue(before, products, day), meta={"delivered": day.isoformat()})


def prices_on_sale_day(fact: DataFrame, prices: DataFrame) -> DataFrame:
    """Each fact row with the catalogue price that held on its sale day.

    ``prices`` has ``product_id``, ``valid_from`` and ``price``; an entry holds
    until the product's next one, and of several for one day the highest price
    counts.  A product's entries travel as one sorted list, so a sale finds its
    own with an equality join instead of comparing dates across products.  A
    sale without a date, a product or a price yet has nulls.
    """
    daily = prices.groupBy(surrogate_key("product_id").alias("key"), F.col("valid_from").cast("date").alias("day")).agg(F.max("price").alias("price"))
    lists = daily.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("day", "price"))).alias("prices"))
    sales = lookup(fact, lists, "product_key", "key", {"__prices": "prices"})
    sold = date_from_key("bought_date_key")
    sales = sales.withColumn("__held", F.try_element_at(F.filter("__prices", lambda p: p["day"] <= sold), F.lit(-1)))
    deviation = F.round(F.col("total_amount") - F.col("__held.price") * F.col("qty"), 2)
    return sales.select(*fact.columns, F.col("__held.day").alias("valid_from"), F.col("__held.price").alias("valid_price"), deviation.alias("deviation"))
