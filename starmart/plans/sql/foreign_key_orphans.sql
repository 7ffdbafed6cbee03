SELECT 'customer_key' AS column_name, count(*) FILTER (WHERE customer_key IS NULL) AS null_rows,
       count(*) FILTER (WHERE customer_key IS NOT NULL AND customer_key NOT IN (SELECT customer_key FROM dim_customer WHERE customer_key IS NOT NULL)) AS orphan_rows
FROM fact_sales
UNION ALL SELECT 'product_key', count(*) FILTER (WHERE product_key IS NULL),
       count(*) FILTER (WHERE product_key IS NOT NULL AND product_key NOT IN (SELECT product_key FROM dim_product WHERE product_key IS NOT NULL)) FROM fact_sales
UNION ALL SELECT 'channel_key', count(*) FILTER (WHERE channel_key IS NULL),
       count(*) FILTER (WHERE channel_key IS NOT NULL AND channel_key NOT IN (SELECT channel_key FROM dim_channel WHERE channel_key IS NOT NULL)) FROM fact_sales
UNION ALL SELECT 'sales_agent_key', count(*) FILTER (WHERE sales_agent_key IS NULL),
       count(*) FILTER (WHERE sales_agent_key IS NOT NULL AND sales_agent_key NOT IN (SELECT sales_agent_key FROM dim_sales_agent WHERE sales_agent_key IS NOT NULL)) FROM fact_sales
UNION ALL SELECT 'geography_key', count(*) FILTER (WHERE geography_key IS NULL),
       count(*) FILTER (WHERE geography_key IS NOT NULL AND geography_key NOT IN (SELECT geography_key FROM dim_geography WHERE geography_key IS NOT NULL)) FROM fact_sales
UNION ALL SELECT 'bought_date_key', count(*) FILTER (WHERE bought_date_key IS NULL),
       count(*) FILTER (WHERE bought_date_key IS NOT NULL AND bought_date_key NOT IN (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL)) FROM fact_sales
