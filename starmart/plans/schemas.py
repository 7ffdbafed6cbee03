"""Declared columns and types of the mart's tables (contract order)."""

from __future__ import annotations

from starmart.operators.contracts import parse_contract

FACT_SALES = parse_contract(
    "sales_key string, channel_key int, bought_date_key int, commissionpaid double, "
    "commissionpct double, customer_key string, geography_key int, product_key string, "
    "product_price double, qty int, total_amount double, transaction_id bigint, sales_agent_key int"
)
DIM_CHANNEL = parse_contract("channel_key int, channel_name string, original_channel_id int")
DIM_SALES_AGENT = parse_contract(
    "sales_agent_key int, reseller_name string, original_reseller_id int, commission_pct double"
)
DIM_CUSTOMER = parse_contract(
    "customer_key string, original_customer_id bigint, customer_first_name string, "
    "customer_last_name string, customer_email string, customer_phone string, "
    "customer_address string, customer_city string, customer_country string, "
    "customer_postal_code string, sales_agent_key int"
)
DIM_GEOGRAPHY = parse_contract("geography_key int, country_name string, city_name string, region_name string")
DIM_PRODUCT = parse_contract(
    "product_key string, product_name string, geography_key int, original_product_id string, product_price double"
)
DIM_DATE = parse_contract(
    "date_key int, date_value date, day_of_year bigint, week_key bigint, week_of_year bigint, "
    "day_of_week bigint, iso_day_of_week bigint, day_name string, first_day_of_week date, "
    "last_day_of_week date, month_key string, month_of_year bigint, day_of_month bigint, "
    "month_name_short string, month_name string, first_day_of_month date, last_day_of_month date, "
    "quarter_key int, quarter_of_year bigint, day_of_quarter int, quarter_desc_short string, "
    "quarter_desc string, first_day_of_quarter date, last_day_of_quarter date, year_key int, "
    "first_day_of_year date, last_day_of_year date, ordinal_weekday_of_month bigint"
)

# Core tables: contract and primary key (the fact has none).
CORE_TABLES = {
    "dim_date": (DIM_DATE, ["date_key"]),
    "dim_geography": (DIM_GEOGRAPHY, ["geography_key"]),
    "dim_channel": (DIM_CHANNEL, ["channel_key"]),
    "dim_sales_agent": (DIM_SALES_AGENT, ["sales_agent_key"]),
    "dim_product": (DIM_PRODUCT, ["product_key"]),
    "dim_customer": (DIM_CUSTOMER, ["customer_key"]),
    "fact_sales": (FACT_SALES, []),
}

STAGING_DIRECT_SALES = parse_contract(
    "customer_key string, transaction_id bigint, product_key string, channel_key int, "
    "reseller_id bigint, bought_date_key int, total_amount double, qty int, product_price double, "
    "geography_key int, commissionpaid double, commissionpct double, loaded_timestamp timestamp"
)
STAGING_FLAT_RESELLER_SALES = parse_contract(
    "customer_key string, transaction_id bigint, product_key string, channel_key int, "
    "reseller_id bigint, bought_date_key int, total_amount decimal(18,3), quantity int, "
    "product_price decimal(18,3), geography_key int, commissionpaid double, commissionpct double, "
    "loaded_timestamp timestamp"
)
STAGING_NESTED_RESELLER_SALES = parse_contract(
    "customer_key string, transaction_id bigint, product_name string, product_key string, "
    "channel_key int, reseller_id bigint, bought_date_key int, total_amount decimal(18,3), "
    "quantity int, product_price decimal(18,3), geography_key int, commissionpaid double, "
    "commissionpct double, loaded_timestamp timestamp, created_date string"
)
STAGING_TRANSACTIONS = STAGING_DIRECT_SALES

RAW_NESTED_FEED = parse_contract(
    "product_name string, qty bigint, total_amount double, sales_channel string, "
    "customer_first_name string, customer_last_name string, customer_email string, "
    "customer_phone string, customer_address string, customer_city string, "
    "customer_country string, customer_postal_code string, series_city string, "
    "created_date string, reseller_id bigint, transaction_id bigint, loaded_timestamp timestamp"
)

CUSTOMER_ATTRIBUTES = [
    "customer_first_name",
    "customer_last_name",
    "customer_email",
    "customer_phone",
    "customer_address",
    "customer_city",
    "customer_country",
    "customer_postal_code",
]
