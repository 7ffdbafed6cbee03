"""Jobs: one function per job, each taking a Spark session and the folder of
source tables, and returning its result as a DataFrame.

Jobs that report on the star schema share one stored mart per source folder
and Spark application, built on first use in the cluster's shared folder
(``spark.checkpoint.dir``); a load that already finished is not repeated.
Jobs that themselves load (``mart_first_load``, landing, partitioned writes)
write into a fresh warehouse of their own.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import parse_date
from starmart.functions.keys import packed, unpacked
from starmart.operators import quality
from starmart.operators.bitmaps import bitmap_of, flag_possible
from starmart.operators.relational import union_all, union_widening
from starmart.plans import audits, checks, core, reports
from starmart.plans.arrivals import revenue_as_known as known_revenue
from starmart.plans.calendar import DEFAULT_START, dim_date, year_bounds_of
from starmart.plans.history import prices_on_sale_day
from starmart.plans.mart import DEFAULT_LOAD_TIME, STAGED_SALES, Mart, last_load, refresh, sale_month
from starmart.plans.raw import RAW_NAMES, land, land_nested_feed as land_nested
from starmart.plans.schemas import STAGING_TRANSACTIONS
from starmart.sources.files import ARRIVAL_LOGS, SOURCE_SCHEMAS, Sources
from starmart.sources.store import TableStore, shared_root, stored

CORE = ["dim_date", "dim_geography", "dim_channel", "dim_sales_agent", "dim_product", "dim_customer", "fact_sales"]


# -- warehouses ----------------------------------------------------------
def warehouse_root(spark: SparkSession, purpose: str) -> str:
    """A folder for this application's tables under the shared folder."""
    app = spark.sparkContext.applicationId
    return f"{shared_root(spark)}/starmart/{app}/{purpose}"


def fresh_store(spark: SparkSession, purpose: str) -> TableStore:
    """A new, empty warehouse for a job that loads by itself."""
    return TableStore(spark, warehouse_root(spark, f"{purpose}-{uuid.uuid4().hex[:10]}"))


def stored_mart(spark: SparkSession, source_dir: str, loaded_at=DEFAULT_LOAD_TIME) -> Mart:
    """The mart loaded from ``source_dir``, built once per application."""
    digest = hashlib.sha1(f"{source_dir}|{loaded_at}".encode()).hexdigest()[:16]
    store = TableStore(spark, warehouse_root(spark, f"marts/{digest}"))
    if last_load(store) is not None:
        return Mart(store)
    return refresh(Sources(spark, source_dir), store, loaded_at)


def core_tables(mart: Mart) -> dict[str, DataFrame]:
    """The seven core tables of a stored mart, by name."""
    return {name: mart.table(name) for name in CORE}


# -- loads ---------------------------------------------------------------
def mart_first_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """First full load into an empty warehouse; returns the stored fact."""
    return refresh(Sources(spark, source_dir), fresh_store(spark, "first-load")).fact()


def land_raw_sources(spark: SparkSession, source_dir: str, loaded_at=DEFAULT_LOAD_TIME) -> DataFrame:
    """Land all eight sources with one load time; rows landed per source."""
    sources = Sources(spark, source_dir)
    store = fresh_store(spark, "raw-landing")
    parts = []
    for name in SOURCE_SCHEMAS:
        written = store.publish("raw", RAW_NAMES[name], land(name, sources[name], loaded_at))
        parts.append(written.agg(F.count(F.lit(1)).alias("landed_rows")).select(F.lit(name).alias("table_name"), "landed_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def partitioned_fact_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the fact partitioned by sale month; rows per written partition,
    counted from the written table."""
    from starmart.plans.core import write_fact_by_month

    written = write_fact_by_month(fresh_store(spark, "fact-by-month"), stored_mart(spark, source_dir).fact(), gathered=True)
    return written.groupBy("sale_month").agg(F.count(F.lit(1)).alias("rows"))


def land_nested_feed(spark: SparkSession, source_dir: str, loaded_at=DEFAULT_LOAD_TIME) -> DataFrame:
    """The nested reseller feed landed flat in the raw layer."""
    store = fresh_store(spark, "raw-nested")
    nested = Sources(spark, source_dir)["reseller_nested_sales"]
    return store.publish("raw", RAW_NAMES["reseller_nested_sales"], land_nested(nested, loaded_at))


# -- stored tables of the mart --------------------------------------------
def dim_geography_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The geography dimension: cities as delivered, keyed by their id."""
    return stored_mart(spark, source_dir).table("dim_geography")


def dim_channel_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The channel dimension: one row per delivered channel."""
    return stored_mart(spark, source_dir).table("dim_channel")


def dim_sales_agent_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales-agent dimension: resellers by their own id plus agent 0 for direct sales."""
    return stored_mart(spark, source_dir).table("dim_sales_agent")


def dim_product_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension: hashed keys and the geography of each product's city."""
    return stored_mart(spark, source_dir).table("dim_product")


def dim_customer_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension: direct customers plus reseller customers merged by email."""
    return stored_mart(spark, source_dir).table("dim_customer")


def dim_date_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored default calendar."""
    return stored_mart(spark, source_dir).table("dim_date")


def staging_direct_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Direct sales in the common staged shape, keys hashed and no commission."""
    return stored_mart(spark, source_dir).table("staging_direct_sales")


def staging_flat_reseller_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flat reseller feed staged: names matched exactly, money rounded, commission computed."""
    return stored_mart(spark, source_dir).table("staging_flat_reseller_sales")


def staging_nested_reseller_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nested reseller feed staged like the flat one, keeping product name and created date."""
    return stored_mart(spark, source_dir).table("staging_nested_reseller_sales")


def staging_all_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three staged feeds stacked in one 13-column shape."""
    return stored_mart(spark, source_dir).table("staging_transactions")


# -- calendar --------------------------------------------------------------
def calendar_custom_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar for whole years spanning every valid sale date."""
    s = Sources(spark, source_dir)
    dates = (
        s["direct_sales"].select(F.expr("try_cast(bought_date AS date)").alias("d"))
        .unionByName(s["reseller_flat_sales"].select(F.expr("try_cast(created_date AS date)").alias("d")))
        .unionByName(s["reseller_nested_sales"].select(F.expr("try_cast(created_date AS date)").alias("d")))
    )
    bounds = year_bounds_of(dates, "d")
    if bounds is None:
        return dim_date(spark, DEFAULT_START, DEFAULT_START)
    return dim_date(spark, *bounds)


# -- tables kept beside the fact ---------------------------------------------
def fact_latest_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact with one row per sale: its version that was delivered last."""
    mart = stored_mart(spark, source_dir)
    parts = []
    for source, log in ARRIVAL_LOGS.items():
        staged = union_widening(STAGING_TRANSACTIONS, mart.table(STAGED_SALES[source]).withColumnRenamed("quantity", "qty"))
        arrivals = spark.read.parquet(f"{source_dir}/{log}.parquet")
        if "reseller_id" not in arrivals.columns:
            arrivals = arrivals.withColumn("reseller_id", F.lit(0).cast("bigint"))
        parts.append(core.latest_versions(staged, arrivals))
    fact = core.fact_sales(union_all(*parts), mart.table("dim_sales_agent"))
    return fresh_store(spark, "latest-versions").publish_by_value("core", "fact_sales", fact, sale_month(fact), gathered=True)


def sales_wide_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The star as one table of sales with names instead of keys."""
    mart = stored_mart(spark, source_dir)
    fact = mart.fact().withColumns({key: packed(key) for key in ("sales_key", "customer_key")})
    dims = core_tables(mart)
    dims["dim_customer"] = dims["dim_customer"].withColumn("customer_key", packed("customer_key"))
    wide = reports.sales_wide_table(fact, dims).withColumn("sales_key", unpacked("sales_key"))
    return fresh_store(spark, "wide").publish("core", "sales_wide", wide)


def price_on_sale_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sale with the catalogue price of its day and what it deviates by."""
    prices = spark.read.parquet(f"{source_dir}/product_prices.parquet")
    return prices_on_sale_day(stored_mart(spark, source_dir).fact(), prices).select(
        "sales_key", "transaction_id", "sales_agent_key", "product_key", "bought_date_key", "qty", "total_amount", "valid_from", "valid_price", "deviation"
    )


def quality_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row checks of the fact per sale month; only changed months are read."""
    store = stored_mart(spark, source_dir).store
    month = lambda results: results["sale_month"]
    return store.derive_by_value("core", "quality_by_month", [("core", "fact_sales")], checks.row_checks_by_month, month)


def customers_in_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct customers of every span of months, from sketches."""
    store = stored_mart(spark, source_dir).store
    month = lambda sketches: sketches["sale_month"]
    sketches = store.derive_by_value("core", "customer_sketches", [("core", "fact_sales")], reports.customer_sketches, month)
    return reports.customers_in_period(sketches)


# -- data checks -----------------------------------------------------------
def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failure count of each of the mart's 32 data checks."""
    return checks.mart_quality_report(core_tables(stored_mart(spark, source_dir)))


def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated values of the columns the mart declares unique."""
    return checks.repeated_values(core_tables(stored_mart(spark, source_dir)))


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null counts of the 17 columns the mart declares not null."""
    return checks.null_counts(core_tables(stored_mart(spark, source_dir)))


def check_accepted_channel_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Channel names outside the accepted list, with their row counts."""
    dim = stored_mart(spark, source_dir).table("dim_channel")
    return quality.check_accepted_values(dim, "channel_name", checks.ACCEPTED_CHANNEL_NAMES).select(
        "channel_name", F.col("rows").cast("bigint")
    )


def check_product_price_positive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products whose price is not above zero."""
    return quality.check_positive(stored_mart(spark, source_dir).table("dim_product"), "product_price")


def check_commission_rate_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales agents whose commission rate lies outside 0 to 1."""
    return quality.check_in_range(stored_mart(spark, source_dir).table("dim_sales_agent"), "commission_pct", 0, 1)


def check_commission_null_iff_direct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows with a commission on a direct sale or none on a listed reseller's sale."""
    fact = stored_mart(spark, source_dir).fact()
    return quality.check_null_iff(fact, quality.commission_null_iff_direct_violation())


def check_sales_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    """One sales key that occurs more than once, if any."""
    return quality.check_grain(stored_mart(spark, source_dir).fact(), ["sales_key"])


def check_positive_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows whose amount is zero or negative."""
    return quality.check_positive(stored_mart(spark, source_dir).fact(), "total_amount")


def primary_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null or repeated keys of the dimensions a load of ``source_dir`` would
    publish; any row means the load refuses that dimension."""
    from starmart.plans.mart import candidate_dimensions

    return checks.dimension_key_violations(candidate_dimensions(Sources(spark, source_dir)))


def foreign_key_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per fact foreign key: null rows and rows matching no dimension row."""
    return checks.foreign_key_orphans(core_tables(stored_mart(spark, source_dir)))


def customer_lookup_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows whose customer key has no customer-dimension row."""
    mart = stored_mart(spark, source_dir)
    return reports.customer_lookup_orphans(mart.fact(), mart.table("dim_customer"))


# -- reports ---------------------------------------------------------------
def revenue_by_month_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Direct-sales rows, units and revenue per month and channel."""
    mart = stored_mart(spark, source_dir)
    return reports.revenue_by_month_channel(mart.fact(), mart.table("dim_channel"))


def revenue_commission_by_quarter_region_agent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and commission per quarter, card region and sales agent."""
    mart = stored_mart(spark, source_dir)
    return reports.revenue_commission_by_quarter_region_agent(
        mart.fact(), mart.table("dim_date"), mart.table("dim_geography"), mart.table("dim_sales_agent")
    )


def reseller_commission_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly statement per listed reseller: rows, revenue and commission owed."""
    mart = stored_mart(spark, source_dir)
    return reports.reseller_commission_statement(mart.fact(), mart.table("dim_sales_agent"))


def top_products_by_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best-selling products by revenue in each quarter."""
    mart = stored_mart(spark, source_dir)
    return reports.top_products_by_quarter(mart.fact(), mart.table("dim_date"), mart.table("dim_product"))


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: first and last sale date, rows, units and spend."""
    return reports.customer_lifetime_value(stored_mart(spark, source_dir).fact())


def customer_geography_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, units and revenue per customer country and country on the card."""
    mart = stored_mart(spark, source_dir)
    return reports.customer_geography_revenue(mart.fact(), mart.table("dim_customer"), mart.table("dim_geography"))


def late_delivery_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sales source and sale month: how long after the sale each one arrived."""
    sources = Sources(spark, source_dir)
    parts = []
    for name, log in ARRIVAL_LOGS.items():
        direct = name == "direct_sales"
        keys = ["transaction_id"] if direct else ["reseller_id", "transaction_id"]
        arrivals = spark.read.parquet(f"{source_dir}/{log}.parquet")
        delays = reports.delivery_delays(sources[name], arrivals, keys, "bought_date" if direct else "created_date")
        parts.append(delays.select(F.lit(name).alias("source"), "*"))
    return parts[0].union(parts[1]).union(parts[2])


def revenue_as_known(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue of each sale month as it was known at the end of each later month."""
    sources = Sources(spark, source_dir)
    sales, arrivals = [], []
    for name, log in ARRIVAL_LOGS.items():
        direct = name == "direct_sales"
        seller = F.lit(0).cast("bigint").alias("reseller_id") if direct else F.col("reseller_id")
        sale = [F.lit(name).alias("source"), seller, "transaction_id"]
        quantity = F.col("quantity" if name == "reseller_flat_sales" else "qty").alias("qty")
        amount = F.col("amount" if direct else "total_amount").alias("amount")
        sales.append(sources[name].select(*sale, quantity, amount, parse_date("bought_date" if direct else "created_date").alias("sold")))
        logged = spark.read.parquet(f"{source_dir}/{log}.parquet")
        arrivals.append(logged.select(*sale, "qty", F.col("arrived_at").cast("timestamp").alias("arrived_at")))
    return known_revenue(union_all(*sales), union_all(*arrivals))


def sales_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and revenue per ISO weekday and channel."""
    mart = stored_mart(spark, source_dir)
    return reports.sales_by_weekday(mart.fact(), mart.table("dim_date"), mart.table("dim_channel"))


def revenue_by_product_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly units, revenue and distinct products per country of the card's city."""
    mart = stored_mart(spark, source_dir)
    return reports.revenue_by_product_country(mart.fact(), mart.table("dim_date"), mart.table("dim_geography"))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active customers per first-purchase month and months since."""
    return reports.cohort_retention(stored_mart(spark, source_dir).fact())


def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buying customers per month (HyperLogLog++)."""
    return reports.approx_distinct_customers_by_month(stored_mart(spark, source_dir).fact())


def approx_amount_quantiles_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per channel."""
    mart = stored_mart(spark, source_dir)
    return reports.approx_amount_quantiles_by_channel(mart.fact(), mart.table("dim_channel"))


def heavy_hitter_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products holding at least 1% of all fact rows, with their shares."""
    mart = stored_mart(spark, source_dir)
    return reports.heavy_hitter_products(mart.fact(), mart.table("dim_product"))


def sales_rollup_channel_agent_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and revenue rolled up from (year, agent, channel) to a grand total."""
    mart = stored_mart(spark, source_dir)
    return reports.sales_rollup_channel_agent_year(mart.fact(), mart.table("dim_date"), mart.table("dim_channel"))


def running_revenue_by_agent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue per sales agent with its running total."""
    return reports.running_revenue_by_agent(stored_mart(spark, source_dir).fact())


def commission_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Commission booked per reseller and month against rate times revenue."""
    mart = stored_mart(spark, source_dir)
    return reports.commission_reconciliation(mart.fact(), mart.table("dim_sales_agent"))


def returns_by_product_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returned cards per product and month: rows, units and amount refunded."""
    mart = stored_mart(spark, source_dir)
    return reports.returns_by_product_month(mart.fact(), mart.table("dim_product"))


def channel_mix_by_agent_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each channel's share of a sales agent's rows and revenue per year."""
    mart = stored_mart(spark, source_dir)
    return reports.channel_mix_by_agent_year(mart.fact(), mart.table("dim_date"), mart.table("dim_channel"))


def load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and current version of every stored table after a load, by layer."""
    from starmart.plans.mart import LAYER_OF

    mart = stored_mart(spark, source_dir)
    parts = []
    for name, layer in LAYER_OF.items():
        version = mart.store.versions(layer, name)[-1]
        parts.append(
            mart.table(name).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "rows",
                F.lit(version).cast("int").alias("version"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each card the ten others that most of its customers bought too."""
    fact = stored_mart(spark, source_dir).fact()
    found = reports.product_recommendations(fact.withColumns({key: packed(key) for key in ("customer_key", "product_key")}))
    return found.withColumns({key: unpacked(key) for key in ("product_key", "also_product_key")})


def price_mismatch_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows whose amount differs from catalogue price times quantity."""
    return audits.price_mismatch_report(stored_mart(spark, source_dir).fact())


# -- feed audits -----------------------------------------------------------
def collapse_reseller_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """One customer per reseller and exact email, attributes taken column by column, with sales."""
    s = Sources(spark, source_dir)
    return audits.collapse_reseller_customers(s["reseller_flat_sales"], s["reseller_nested_sales"])


def unmatched_names_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed product and channel names that match nothing, flagging near matches."""
    s = Sources(spark, source_dir)
    return audits.unmatched_names_report(
        s["reseller_flat_sales"], s["reseller_nested_sales"], s["products"], s["channels"]
    )


def match_reseller_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resellers' own listings tied to the product with the nearest name."""
    listings = spark.read.parquet(f"{source_dir}/reseller_listings.parquet")
    return audits.match_reseller_listings(listings, Sources(spark, source_dir)["products"])


def duplicate_transactions_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale ids delivered more than once per feed: copies and distinct versions."""
    s = Sources(spark, source_dir)
    return audits.duplicate_transactions_report(s["direct_sales"], s["reseller_flat_sales"], s["reseller_nested_sales"])


def customer_email_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reseller customers split only by the case or blanks of their email."""
    s = Sources(spark, source_dir)
    return audits.customer_email_variants(s["reseller_flat_sales"], s["reseller_nested_sales"])


def reseller_customer_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normal emails seen at two or more sellers."""
    s = Sources(spark, source_dir)
    return audits.reseller_customer_overlap(s["customers"], s["reseller_flat_sales"], s["reseller_nested_sales"])


def backfilled_sales_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and amount per feed and month for sales dated before 2019."""
    s = Sources(spark, source_dir)
    return audits.backfilled_sales_report(s["direct_sales"], s["reseller_flat_sales"], s["reseller_nested_sales"])


# -- sampling and identity -------------------------------------------------
def sample_sales_stratified(spark: SparkSession, source_dir: str, seed: int = 7) -> DataFrame:
    """A repeatable 1% sample of fact rows in every (sales agent, month)."""
    from starmart.functions.dates import month_key_from_date_key
    from starmart.operators.sampling import stratified_sample

    fact = stored_mart(spark, source_dir).fact()
    # Content and copy number identify a row wherever it is stored.  Only rows
    # whose content may occur twice are shuffled to be numbered.
    hashed = fact.withColumn("content", F.xxhash64(*fact.columns))
    repeated = stored(hashed.groupBy("content").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("content"), "repeated-rows")
    flagged = flag_possible(hashed, bitmap_of(repeated, "content"), "content")
    same_row = Window.partitionBy(*fact.columns).orderBy("sales_key")
    month = month_key_from_date_key("bought_date_key").alias("month_key")
    rows = union_all(*[
        flagged.where(rows_).select(month, *fact.columns, copy.alias("__copy"))
        for rows_, copy in (("not possible", F.lit(1)), ("possible", F.row_number().over(same_row)))
    ])
    sample = stratified_sample(
        rows, ["sales_agent_key", "month_key"], one_in=100, seed=seed, identity=[F.col(c) for c in (*fact.columns, "__copy")]
    )
    return sample.select("month_key", *fact.columns)


def customer_identity_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers linked by normal email or exact phone, grouped into people."""
    from starmart.functions.text import normal_email
    from starmart.operators.graph import component_sizes, connected_components

    customers = stored_mart(spark, source_dir).table("dim_customer")
    key = packed("customer_key").alias("id")
    nodes = customers.select(key)
    values = [F.concat(F.lit("e:"), normal_email("customer_email")), F.concat(F.lit("p:"), F.col("customer_phone"))]
    links = union_all(*[customers.select(key, packed(F.md5(value)).alias("value")) for value in values])
    labelled = component_sizes(connected_components(nodes, links))
    return labelled.select(
        unpacked("id").alias("customer_key"),
        unpacked("component").alias("person_key"),
        F.col("component_size").cast("bigint"),
    )


# -- models ----------------------------------------------------------------
def monthly_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units per product for the three months after the data ends."""
    from starmart.plans import models

    mart = stored_mart(spark, source_dir)
    return models.monthly_demand_forecast(mart.fact(), mart.table("dim_product"))


def demand_forecast_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The demand forecast's error on the last three months, held out."""
    from starmart.plans import models

    mart = stored_mart(spark, source_dir)
    return models.forecast_backtest(mart.fact(), mart.table("dim_product"))


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers clustered by recency, frequency and spend."""
    from starmart.plans import models

    return models.customer_segments(stored_mart(spark, source_dir).fact())


def channel_propensity_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scored held-out reseller sales from a model predicting their channel."""
    from starmart.plans import models

    mart = stored_mart(spark, source_dir)
    return models.channel_propensity(
        mart.table("staging_transactions"), mart.table("dim_customer"), mart.table("dim_channel")
    )
