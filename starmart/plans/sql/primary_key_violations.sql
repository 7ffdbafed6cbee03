SELECT 'dim_channel' AS table_name, CAST(channel_key AS VARCHAR) AS key_value, count(*) AS rows FROM dim_channel GROUP BY 2 HAVING count(*) > 1 OR key_value IS NULL
UNION ALL SELECT 'dim_sales_agent', CAST(sales_agent_key AS VARCHAR), count(*) FROM dim_sales_agent GROUP BY 2 HAVING count(*) > 1 OR CAST(sales_agent_key AS VARCHAR) IS NULL
UNION ALL SELECT 'dim_product', product_key, count(*) FROM dim_product GROUP BY 2 HAVING count(*) > 1 OR product_key IS NULL
UNION ALL SELECT 'dim_customer', customer_key, count(*) FROM dim_customer GROUP BY 2 HAVING count(*) > 1 OR customer_key IS NULL
UNION ALL SELECT 'dim_geography', CAST(geography_key AS VARCHAR), count(*) FROM dim_geography GROUP BY 2 HAVING count(*) > 1 OR CAST(geography_key AS VARCHAR) IS NULL
UNION ALL SELECT 'dim_date', CAST(date_key AS VARCHAR), count(*) FROM dim_date GROUP BY 2 HAVING count(*) > 1 OR CAST(date_key AS VARCHAR) IS NULL
