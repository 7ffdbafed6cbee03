SELECT 'dim_channel' AS table_name, 'channel_key' AS column_name, CAST(channel_key AS VARCHAR) AS value, count(*) AS occurrences
FROM dim_channel WHERE channel_key IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'dim_channel', 'channel_name', channel_name, count(*) FROM dim_channel WHERE channel_name IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'fact_sales', 'sales_key', sales_key, count(*) FROM fact_sales WHERE sales_key IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'dim_sales_agent', 'sales_agent_key', CAST(sales_agent_key AS VARCHAR), count(*) FROM dim_sales_agent WHERE sales_agent_key IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'dim_customer', 'customer_key', customer_key, count(*) FROM dim_customer WHERE customer_key IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'dim_geography', 'geography_key', CAST(geography_key AS VARCHAR), count(*) FROM dim_geography WHERE geography_key IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'dim_product', 'product_key', product_key, count(*) FROM dim_product WHERE product_key IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'dim_date', 'date_key', CAST(date_key AS VARCHAR), count(*) FROM dim_date WHERE date_key IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'dim_date', 'date_value', strftime(date_value, '%Y-%m-%d'), count(*) FROM dim_date WHERE date_value IS NOT NULL GROUP BY 3 HAVING count(*) > 1
