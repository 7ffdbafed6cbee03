"""Sales months as they were known when later deliveries had arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.money import SUM_TYPE

SALE = ["source", "reseller_id", "transaction_id"]


def revenue_as_known(sales: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Sales and revenue per sale month, as known at the end of each month.

    ``sales`` has ``source``, ``reseller_id``, ``transaction_id``, ``qty``,
    ``amount`` and ``sold`` (a date); ``arrivals`` the first four and
    ``arrived_at`` (a timestamp).  A sale's rows with one ``qty`` are one
    version: it arrives when first logged, and of differing rows the highest
    amount, then the latest date counts.  Versions never logged are left out.
    A sale stands as the version that arrived last, of several the one with the
    higher ``qty``.  Nulls match.

    Each version adds itself to the month of its arrival and takes the one
    before it away, so only monthly sums are carried through the months.
    """
    entry = F.struct(F.col("amount").cast(SUM_TYPE).alias("amount"), "sold")
    delivered = sales.select(*SALE, "qty", entry.alias("entry"), F.lit(None).cast("timestamp").alias("arrived_at"))
    logged = arrivals.select(*SALE, "qty", F.lit(None).cast(delivered.schema["entry"].dataType).alias("entry"), "arrived_at")
    versions = delivered.unionByName(logged).groupBy(*SALE, "qty").agg(F.max("entry").alias("entry"), F.min("arrived_at").alias("arrived_at"))
    versions = versions.where("entry is not null and arrived_at is not null")

    in_order = Window.partitionBy(*SALE).orderBy("arrived_at", "qty")
    replaced = F.lag("entry").over(in_order)
    steps = versions.select(F.trunc("arrived_at", "month").alias("known"), "entry", replaced.alias("replaced"))
    step = lambda entry, sign: F.struct(
        F.trunc(f"{entry}.sold", "month").alias("sale_month"),
        F.lit(sign).alias("sales"),
        F.when(F.col(f"{entry}.amount").isNotNull(), sign).otherwise(0).alias("priced"),
        F.coalesce(F.col(f"{entry}.amount") * sign, F.lit(0)).cast(SUM_TYPE).alias("revenue"),
    )
    both = F.array_compact(F.array(step("entry", 1), F.when(F.col("replaced").isNotNull(), step("replaced", -1))))
    totals = [F.sum(c).alias(c) for c in ("sales", "priced", "revenue")]
    monthly = steps.select("known", F.inline(both)).groupBy("sale_month", "known").agg(*totals)

    # From here on there is at most one row per pair of months.
    last = F.max("known").over(Window.partitionBy())
    onwards = monthly.withColumn("last", last).withColumn("known", F.explode(F.expr("sequence(known, last, interval 1 month)")))
    standing = onwards.groupBy("sale_month", "known").agg(*totals).where("sales > 0")
    return standing.select(
        F.date_format("sale_month", "yyyyMM").alias("sale_month"),
        F.date_format("known", "yyyyMM").alias("known_month"),
        "sales",
        F.when(F.col("priced") > 0, F.round("revenue", 2)).cast("double").alias("revenue"),
    )
