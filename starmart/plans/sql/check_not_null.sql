SELECT 'dim_channel' AS table_name, 'channel_key' AS column_name, count(*) FILTER (WHERE channel_key IS NULL) AS null_rows FROM dim_channel
UNION ALL SELECT 'dim_channel', 'channel_name', count(*) FILTER (WHERE channel_name IS NULL) FROM dim_channel
UNION ALL SELECT 'fact_sales', 'sales_key', count(*) FILTER (WHERE sales_key IS NULL) FROM fact_sales
UNION ALL SELECT 'fact_sales', 'channel_key', count(*) FILTER (WHERE channel_key IS NULL) FROM fact_sales
UNION ALL SELECT 'fact_sales', 'bought_date_key', count(*) FILTER (WHERE bought_date_key IS NULL) FROM fact_sales
UNION ALL SELECT 'fact_sales', 'customer_key', count(*) FILTER (WHERE customer_key IS NULL) FROM fact_sales
UNION ALL SELECT 'fact_sales', 'geography_key', count(*) FILTER (WHERE geography_key IS NULL) FROM fact_sales
UNION ALL SELECT 'fact_sales', 'product_key', count(*) FILTER (WHERE product_key IS NULL) FROM fact_sales
UNION ALL SELECT 'fact_sales', 'qty', count(*) FILTER (WHERE qty IS NULL) FROM fact_sales
UNION ALL SELECT 'fact_sales', 'total_amount', count(*) FILTER (WHERE total_amount IS NULL) FROM fact_sales
UNION ALL SELECT 'dim_sales_agent', 'sales_agent_key', count(*) FILTER (WHERE sales_agent_key IS NULL) FROM dim_sales_agent
UNION ALL SELECT 'dim_customer', 'customer_key', count(*) FILTER (WHERE customer_key IS NULL) FROM dim_customer
UNION ALL SELECT 'dim_customer', 'customer_email', count(*) FILTER (WHERE customer_email IS NULL) FROM dim_customer
UNION ALL SELECT 'dim_geography', 'geography_key', count(*) FILTER (WHERE geography_key IS NULL) FROM dim_geography
UNION ALL SELECT 'dim_product', 'product_key', count(*) FILTER (WHERE product_key IS NULL) FROM dim_product
UNION ALL SELECT 'dim_date', 'date_key', count(*) FILTER (WHERE date_key IS NULL) FROM dim_date
UNION ALL SELECT 'dim_date', 'date_value', count(*) FILTER (WHERE date_value IS NULL) FROM dim_date
