"""Reports over the finished star schema.

Each report takes the stored fact and the dimensions it needs.  Dimension
attributes come from broadcast lookups (dimensions of master data and the
calendar are small and size-checked); attributes that depend only on a group
key are looked up after aggregation so the join sees one row per group.
Money totals are exact decimal sums rounded to 2 places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import month_key_from_date_key, month_number_from_date_key
from starmart.functions.money import SUM_TYPE, money_sum
from starmart.operators.pairs import common_groups
from starmart.operators.relational import bounded_broadcast, lookup
from starmart.sources.store import stored


def _count() -> F.Column:
    return F.count(F.lit(1))


def revenue_by_month_channel(fact: DataFrame, dim_channel: DataFrame) -> DataFrame:
    """Direct-sales rows, units and revenue per sale month and channel."""
    direct = fact.where(F.col("sales_agent_key") == 0).select(
        month_key_from_date_key("bought_date_key").alias("month_key"), "channel_key", "qty", "total_amount"
    )
    agg = direct.groupBy("month_key", "channel_key").agg(
        _count().alias("sales"),
        F.sum("qty").cast("bigint").alias("units"),
        F.sum(F.col("total_amount").cast(SUM_TYPE)).alias("revenue_exact"),
    )
    agg = lookup(agg, dim_channel, "channel_key", "channel_key", {"channel_name": "channel_name"})
    return agg.groupBy("month_key", "channel_name").agg(
        F.sum("sales").cast("bigint").alias("sales"),
        F.sum("units").cast("bigint").alias("units"),
        F.round(F.sum("revenue_exact"), 2).cast("double").alias("revenue"),
    )


def revenue_commission_by_quarter_region_agent(
    fact: DataFrame, dim_date: DataFrame, dim_geography: DataFrame, dim_sales_agent: DataFrame
) -> DataFrame:
    """Rows, revenue and commission per quarter, product region and agent."""
    rows = lookup(fact, dim_date, "bought_date_key", "date_key", {"quarter_key": "quarter_key"})
    rows = lookup(rows, dim_geography, "geography_key", "geography_key", {"region_name": "region_name"})
    agg = rows.groupBy("quarter_key", "region_name", "sales_agent_key").agg(
        _count().alias("sales"),
        money_sum("total_amount").alias("revenue"),
        money_sum("commissionpaid").alias("commission"),
    )
    agg = lookup(agg, dim_sales_agent, "sales_agent_key", "sales_agent_key", {"reseller_name": "reseller_name"})
    return agg.select("quarter_key", "region_name", "sales_agent_key", "reseller_name", "sales", "revenue", "commission")


def reseller_commission_statement(fact: DataFrame, dim_sales_agent: DataFrame) -> DataFrame:
    """Per listed reseller and sale month: rows, revenue and commission owed."""
    resold = fact.where(F.col("sales_agent_key").isNotNull() & (F.col("sales_agent_key") != 0))
    agg = resold.groupBy("sales_agent_key", month_key_from_date_key("bought_date_key").alias("month_key")).agg(
        _count().alias("sales"),
        money_sum("total_amount").alias("revenue"),
        money_sum("commissionpaid").alias("commission"),
    )
    agg = lookup(
        agg,
        dim_sales_agent,
        "sales_agent_key",
        "sales_agent_key",
        {"reseller_name": "reseller_name", "commission_pct": "commission_pct"},
    )
    return agg.select("sales_agent_key", "month_key", "reseller_name", "commission_pct", "sales", "revenue", "commission")


def top_products_by_quarter(
    fact: DataFrame, dim_date: DataFrame, dim_product: DataFrame, top: int = 10
) -> DataFrame:
    """The ``top`` products by revenue in each quarter (ties: product key).

    The ranking window runs over (quarter, product) totals, one row per
    product and quarter, never over raw sales.
    """
    rows = fact.where(F.col("product_key").isNotNull() & F.col("bought_date_key").isNotNull())
    rows = lookup(rows, dim_date, "bought_date_key", "date_key", {"quarter_key": "quarter_key"})
    totals = rows.groupBy("quarter_key", "product_key").agg(money_sum("total_amount").alias("revenue"))
    w = Window.partitionBy("quarter_key").orderBy(F.col("revenue").desc(), F.col("product_key").asc())
    ranked = totals.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
    ranked = lookup(ranked, dim_product, "product_key", "product_key", {"product_name": "product_name"})
    return ranked.select("quarter_key", "rank", "product_key", "product_name", "revenue")


def customer_lifetime_value(fact: DataFrame) -> DataFrame:
    """Per customer key: first and last sale date, rows, units and spend.

    A customer holding a large share of all sales (a walk-in account) is
    aggregated partially in every task before the shuffle.
    """
    return fact.groupBy("customer_key").agg(
        F.min("bought_date_key").alias("first_date_key"),
        F.max("bought_date_key").alias("last_date_key"),
        _count().alias("sales"),
        F.sum("qty").cast("bigint").alias("units"),
        money_sum("total_amount").alias("revenue"),
    )


def sales_by_weekday(fact: DataFrame, dim_date: DataFrame, dim_channel: DataFrame) -> DataFrame:
    """Rows and revenue per ISO weekday and channel, dated sales only."""
    rows = fact.where(F.col("bought_date_key").isNotNull())
    agg = rows.groupBy("bought_date_key", "channel_key").agg(
        _count().alias("sales"), F.sum(F.col("total_amount").cast(SUM_TYPE)).alias("revenue_exact")
    )
    agg = lookup(
        agg, dim_date, "bought_date_key", "date_key", {"iso_day_of_week": "iso_day_of_week", "day_name": "day_name"}
    )
    agg = lookup(agg, dim_channel, "channel_key", "channel_key", {"channel_name": "channel_name"})
    return agg.groupBy("iso_day_of_week", "channel_name", "day_name").agg(
        F.sum("sales").cast("bigint").alias("sales"),
        F.round(F.sum("revenue_exact"), 2).cast("double").alias("revenue"),
    ).select("iso_day_of_week", "channel_name", "day_name", "sales", "revenue")


def revenue_by_product_country(fact: DataFrame, dim_date: DataFrame, dim_geography: DataFrame) -> DataFrame:
    """Yearly units, revenue and distinct products per country of the card's city."""
    rows = lookup(fact, dim_date, "bought_date_key", "date_key", {"year_key": "year_key"})
    rows = lookup(rows, dim_geography, "geography_key", "geography_key", {"country_name": "country_name"})
    return rows.groupBy("year_key", "country_name").agg(
        F.sum("qty").cast("bigint").alias("units"),
        money_sum("total_amount").alias("revenue"),
        F.countDistinct("product_key").cast("bigint").alias("products"),
    )


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Distinct active customers per (first-purchase month, months since).

    Each customer's active months are gathered into one set, which is bounded
    by the number of months in the calendar however many sales the customer
    has; the set aggregates partially before the shuffle.
    """
    months = fact.where(F.col("bought_date_key").isNotNull()).select(
        "customer_key", month_number_from_date_key("bought_date_key").alias("m")
    )
    per_customer = months.groupBy("customer_key").agg(F.collect_set("m").alias("ms"))
    active = per_customer.select(F.array_min("ms").alias("cohort"), F.explode("ms").alias("m"))
    counted = active.groupBy("cohort", "m").agg(_count().alias("customers"))
    cohort_month = (F.floor(F.col("cohort") / 12) * 100 + F.col("cohort") % 12 + 1).cast("int").cast("string")
    return counted.select(
        cohort_month.alias("cohort_month"),
        (F.col("m") - F.col("cohort")).cast("int").alias("month_offset"),
        F.col("customers").cast("bigint"),
    )


def approx_distinct_customers_by_month(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per sale month."""
    rows = fact.where(F.col("bought_date_key").isNotNull())
    return rows.groupBy(month_key_from_date_key("bought_date_key").alias("month_key")).agg(
        F.approx_count_distinct("customer_key", rsd).cast("double").alias("customers")
    )


def approx_amount_quantiles_by_channel(
    fact: DataFrame, dim_channel: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per channel.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1 / accuracy) and returns values that occur in the group.
    """
    rows = fact.where(F.col("total_amount").isNotNull())
    rows = lookup(rows, dim_channel, "channel_key", "channel_key", {"channel_name": "channel_name"})
    agg = rows.groupBy("channel_name").agg(
        _count().alias("rows"),
        F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return agg.select(
        "channel_name",
        F.col("rows").cast("bigint"),
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def heavy_hitter_products(fact: DataFrame, dim_product: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of all fact rows.

    One scan counts rows per product; the counts (one row per product) are
    checkpointed so the grand total and the selection reuse them.  Shares
    are exact.
    """
    counts = fact.groupBy("product_key").agg(_count().alias("n")).checkpoint()
    total = counts.agg(F.sum("n")).first()[0] or 0
    if total == 0:
        hits = counts.where(F.lit(False))
    else:
        hits = counts.where(F.col("product_key").isNotNull() & (F.col("n") >= F.lit(min_share * total)))
    hits = hits.select("product_key", (F.col("n") / F.lit(max(total, 1))).cast("double").alias("share_estimate"))
    hits = lookup(hits, dim_product, "product_key", "product_key", {"product_name": "product_name"})
    return hits.select("product_key", "product_name", "share_estimate")


def sales_rollup_channel_agent_year(fact: DataFrame, dim_date: DataFrame, dim_channel: DataFrame) -> DataFrame:
    """Rows and revenue rolled up (year, agent, channel) -> (year, agent) ->
    (year) -> total.  ``level`` counts the rolled-up columns.

    A roll-up copies its input once per level, so the fact is summed up per
    day, agent and channel first.
    """
    amount = F.sum(F.col("total_amount").cast(SUM_TYPE)).alias("amount")
    daily = fact.groupBy("bought_date_key", "sales_agent_key", "channel_key").agg(_count().alias("rows"), amount)
    rows = lookup(daily, dim_date, "bought_date_key", "date_key", {"year_key": "year_key"})
    rows = lookup(rows, dim_channel, "channel_key", "channel_key", {"channel_name": "channel_name"})
    agg = rows.rollup("year_key", "sales_agent_key", "channel_name").agg(
        F.grouping_id().alias("gid"),
        F.sum("rows").alias("sales"),
        F.round(F.sum("amount"), 2).cast("double").alias("revenue"),
    )
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).when(F.col("gid") == 3, 2).otherwise(3)
    return agg.select(
        level.cast("int").alias("level"), "year_key", "sales_agent_key", "channel_name",
        F.col("sales").cast("bigint"), "revenue",
    )


def running_revenue_by_agent(fact: DataFrame) -> DataFrame:
    """Monthly revenue per agent and its running total in month order.

    The running window sees one row per (agent, month).
    """
    rows = fact.where(F.col("bought_date_key").isNotNull())
    monthly = rows.groupBy("sales_agent_key", month_key_from_date_key("bought_date_key").alias("month_key")).agg(
        F.round(F.sum(F.col("total_amount").cast(SUM_TYPE)), 2).alias("revenue_dec")
    )
    w = Window.partitionBy("sales_agent_key").orderBy("month_key").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "sales_agent_key",
        "month_key",
        F.col("revenue_dec").cast("double").alias("revenue"),
        F.sum("revenue_dec").over(w).cast("double").alias("running_revenue"),
    )


def customer_lookup_orphans(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Fact rows whose customer key has no customer-dimension row.

    Distinct fact keys are found first (partial aggregation collapses a hot
    key such as a walk-in account), compared with the dimension, and only the
    orphan keys are joined back to the fact: broadcast when few, otherwise a
    semi join that adaptive execution splits if one key is skewed.
    """
    # Checkpointed so the optimizer cannot push the anti join below the
    # distinct, which would shuffle every fact row's key instead of the
    # partially aggregated distinct keys.
    keys = fact.select("customer_key").where(F.col("customer_key").isNotNull()).distinct().checkpoint()
    orphan_keys = keys.join(dim_customer.select("customer_key"), "customer_key", "left_anti")
    orphan_keys = bounded_broadcast(orphan_keys, 1_000_000)
    rows = fact.join(orphan_keys, "customer_key", "left_semi")
    return rows.select("sales_key", "transaction_id", "sales_agent_key", "customer_key")


def commission_reconciliation(fact: DataFrame, dim_sales_agent: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Per listed reseller and month: commission booked in the fact against the
    reseller's rate times revenue, with the difference and a flag when it
    exceeds ``tolerance``."""
    statement = reseller_commission_statement(fact, dim_sales_agent)
    # Rate times revenue in exact decimals, so halves round the same way everywhere.
    expected = F.round(F.col("commission_pct").cast("decimal(12,6)") * F.col("revenue").cast("decimal(20,2)"), 2)
    booked = F.col("commission").cast("decimal(20,2)")
    return statement.select(
        "sales_agent_key", "month_key", "reseller_name", "commission_pct", "revenue", "commission",
        expected.cast("double").alias("expected_commission"),
        (booked - expected).cast("double").alias("difference"),
        (F.abs(booked - expected) > tolerance).alias("flagged"),
    )


def returns_by_product_month(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Returned cards (negative quantity) per product and sale month: return
    rows, units returned and amount refunded, beside the month's sales rows
    of that product and the share of rows that are returns."""
    rows = fact.where(F.col("product_key").isNotNull()).select(
        "product_key",
        month_key_from_date_key("bought_date_key").alias("month_key"),
        (F.col("qty") < 0).alias("is_return"),
        "qty",
        "total_amount",
    )
    agg = rows.groupBy("product_key", "month_key").agg(
        _count().alias("sales"),
        F.count_if("is_return").alias("returns"),
        (-F.sum(F.when(F.col("is_return"), F.col("qty")))).cast("bigint").alias("units_returned"),
        (-F.round(F.sum(F.when(F.col("is_return"), F.col("total_amount").cast(SUM_TYPE))), 2)).cast("double").alias("refunded"),
    ).where(F.col("returns") > 0)
    agg = lookup(agg, dim_product, "product_key", "product_key", {"product_name": "product_name"})
    return agg.select(
        "product_key", "product_name", "month_key", F.col("sales").cast("bigint"), F.col("returns").cast("bigint"),
        "units_returned", "refunded", F.round(F.col("returns") / F.col("sales"), 4).alias("return_share"),
    )


def channel_mix_by_agent_year(fact: DataFrame, dim_date: DataFrame, dim_channel: DataFrame) -> DataFrame:
    """Each channel's share of a sales agent's rows and revenue per year."""
    rows = lookup(fact, dim_date, "bought_date_key", "date_key", {"year_key": "year_key"})
    per = rows.groupBy("sales_agent_key", "year_key", "channel_key").agg(
        _count().alias("sales"), F.sum(F.col("total_amount").cast(SUM_TYPE)).alias("revenue_exact")
    )
    per = lookup(per, dim_channel, "channel_key", "channel_key", {"channel_name": "channel_name"})
    per = per.groupBy("sales_agent_key", "year_key", "channel_name").agg(
        F.sum("sales").alias("sales"), F.sum("revenue_exact").alias("revenue_exact")
    )
    w = Window.partitionBy("sales_agent_key", "year_key")
    return per.select(
        "sales_agent_key", "year_key", "channel_name",
        F.col("sales").cast("bigint"),
        F.round("revenue_exact", 2).cast("double").alias("revenue"),
        F.round(F.col("sales") / F.sum("sales").over(w), 4).alias("sales_share"),
        F.round(F.try_divide(F.col("revenue_exact").cast("double"), F.sum("revenue_exact").over(w).cast("double")), 4).alias("revenue_share"),
    )


def customer_geography_revenue(fact: DataFrame, dim_customer: DataFrame, dim_geography: DataFrame) -> DataFrame:
    """Rows, units and revenue per customer country and country on the card.

    A country is null where the customer or the card's city is unknown.  Sales
    are added up per customer and city first, so the customer join sees few
    rows even of a customer who holds a large share of all sales.
    """
    agg = fact.groupBy("customer_key", "geography_key").agg(
        _count().alias("sales"), F.sum("qty").cast("bigint").alias("units"), F.sum(F.col("total_amount").cast(SUM_TYPE)).alias("revenue_exact")
    )
    agg = agg.join(dim_customer.select("customer_key", "customer_country"), "customer_key", "left")
    agg = lookup(agg, dim_geography, "geography_key", "geography_key", {"card_country": "country_name"})
    return agg.groupBy("customer_country", "card_country").agg(
        F.sum("sales").cast("bigint").alias("sales"),
        F.sum("units").cast("bigint").alias("units"),
        F.round(F.sum("revenue_exact"), 2).cast("double").alias("revenue"),
    )


def delivery_delays(sales: DataFrame, arrivals: DataFrame, keys: list[str], sale_date: str) -> DataFrame:
    """Per sale month: sales, those without a logged arrival, and the mean,
    median, 90th percentile and longest delay in days.

    ``keys`` name a sale; its first date and first arrival count.  Both inputs
    meet in one grouping, which also matches null keys.  The percentiles are
    exact: they come from running totals over the number of sales per delay.
    """
    none = F.lit(None).cast("date")
    sold = sales.select(*keys, F.to_date(sale_date).alias("sold"), none.alias("arrived"), F.lit(True).alias("is_sale"))
    logged = arrivals.select(*keys, none.alias("sold"), F.to_date("arrived_at").alias("arrived"), F.lit(False).alias("is_sale"))
    each = sold.union(logged).groupBy(*keys).agg(F.min("sold").alias("sold"), F.min("arrived").alias("arrived"), F.max("is_sale").alias("is_sale"))
    counted = (
        each.where("is_sale")
        .groupBy(F.date_format("sold", "yyyyMM").alias("month_key"), F.date_diff("arrived", "sold").alias("delay"))
        .agg(_count().alias("n"), F.count_if(F.col("arrived").isNull()).alias("unlogged"))
    )
    month = Window.partitionBy("month_key")
    known = F.when(F.col("delay").isNotNull(), F.col("n"))
    counted = counted.withColumns({"upto": F.sum(known).over(month.orderBy("delay")), "known": F.sum(known).over(month)})

    def percentile(percent: int) -> F.Column:
        return F.min(F.when(F.col("upto") * 100 >= F.col("known") * percent, F.col("delay")))

    return counted.groupBy("month_key").agg(
        F.sum("n").alias("sales"),
        F.sum("unlogged").alias("unlogged"),
        (F.sum(F.col("delay") * F.col("n")) / F.sum(known)).alias("avg_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
        F.max("delay").alias("max_days"),
    )


def product_recommendations(fact: DataFrame, most: int = 10) -> DataFrame:
    """For each product, the ``most`` others bought by most of its customers.

    A customer bought a product if one of the sales has units above zero.
    ``share`` is the part of the product's customers who bought the other.
    """
    bought = fact.where("qty > 0 and product_key is not null").select("customer_key", "product_key").distinct()
    bought = stored(bought, "purchases")
    buyers = bought.groupBy("product_key").agg(_count().alias("buyers"))
    shared = common_groups(bought, "customer_key", "product_key")
    best = Window.partitionBy("product_key").orderBy(F.desc("groups"), "other")
    ranked = shared.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.join(buyers, "product_key").select(
        "product_key",
        F.col("rank").cast("int"),
        F.col("other").alias("also_product_key"),
        F.col("groups").alias("customers"),
        (F.col("groups") / F.col("buyers")).alias("share"),
    )


def sales_wide_table(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Every fact row with readable names in place of its keys.

    Of the customer only city and country are shown.  Customers are the one
    dimension that is not broadcast, so they are joined first, while rows are
    short: names are added after that shuffle.
    """
    home = {"customer_city": "customer_city", "customer_country": "customer_country"}
    wide = lookup(fact, dims["dim_customer"], "customer_key", "customer_key", home, broadcast_limit=None)
    wide = lookup(wide, dims["dim_date"], "bought_date_key", "date_key", {"sale_date": "date_value", "year_key": "year_key", "month_key": "month_key"})
    wide = lookup(wide, dims["dim_channel"], "channel_key", "channel_key", {"channel_name": "channel_name"})
    wide = lookup(wide, dims["dim_sales_agent"], "sales_agent_key", "sales_agent_key", {"seller": "reseller_name"})
    wide = lookup(wide, dims["dim_product"], "product_key", "product_key", {"product_name": "product_name"})
    card = {"card_city": "city_name", "card_country": "country_name", "card_region": "region_name"}
    wide = lookup(wide, dims["dim_geography"], "geography_key", "geography_key", card)
    return wide.select(
        "sales_key", "transaction_id", "sale_date", "year_key", "month_key", "channel_name", "seller", "product_name",
        *card, *home, "qty", "total_amount", "commissionpaid",
    )


def customer_sketches(fact: DataFrame) -> DataFrame:
    """One sketch of the distinct customers per month of dated sales."""
    dated = fact.where("bought_date_key is not null")
    month = F.floor(F.col("bought_date_key") / 100).cast("int")
    return dated.groupBy(month.alias("sale_month")).agg(F.hll_sketch_agg("customer_key", 14).alias("customers"))


def customers_in_period(sketches: DataFrame) -> DataFrame:
    """Estimated distinct customers of every span of months.

    Only the monthly sketches are read: a few kilobytes a month, however many
    sales there were.  From each month on, they are merged one after another.
    """
    onwards = Window.orderBy("sale_month").rowsBetween(0, Window.unboundedFollowing)
    spans = sketches.select("sale_month", "customers", F.collect_list(F.struct("sale_month", "customers")).over(onwards).alias("months"))
    merged = F.aggregate(
        F.slice("months", F.lit(2), F.size("months")),
        F.slice("months", 1, 1),
        lambda done, next_: F.concat(
            done, F.array(F.struct(next_["sale_month"].alias("sale_month"), F.hll_union(F.element_at(done, -1)["customers"], next_["customers"]).alias("customers")))
        ),
    )
    each = spans.select(F.col("sale_month").alias("first"), F.inline(merged))
    return each.select(
        F.col("first").cast("string").alias("first_month"),
        F.col("sale_month").cast("string").alias("last_month"),
        F.hll_sketch_estimate("customers").cast("double").alias("customers"),
    )
