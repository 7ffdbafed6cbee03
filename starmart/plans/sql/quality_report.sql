SELECT 'dim_channel' AS table_name, 'unique_channel_key' AS check_name,
       (SELECT count(*) FROM (SELECT channel_key FROM dim_channel WHERE channel_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
UNION ALL SELECT 'dim_channel', 'unique_channel_name', (SELECT count(*) FROM (SELECT channel_name FROM dim_channel WHERE channel_name IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'fact_sales', 'unique_sales_key', (SELECT count(*) FROM (SELECT sales_key FROM fact_sales WHERE sales_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'dim_sales_agent', 'unique_sales_agent_key', (SELECT count(*) FROM (SELECT sales_agent_key FROM dim_sales_agent WHERE sales_agent_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'dim_customer', 'unique_customer_key', (SELECT count(*) FROM (SELECT customer_key FROM dim_customer WHERE customer_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'dim_geography', 'unique_geography_key', (SELECT count(*) FROM (SELECT geography_key FROM dim_geography WHERE geography_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'dim_product', 'unique_product_key', (SELECT count(*) FROM (SELECT product_key FROM dim_product WHERE product_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'dim_date', 'unique_date_key', (SELECT count(*) FROM (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'dim_date', 'unique_date_value', (SELECT count(*) FROM (SELECT date_value FROM dim_date WHERE date_value IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'dim_channel', 'not_null_channel_key', (SELECT count(*) FROM dim_channel WHERE channel_key IS NULL)
UNION ALL SELECT 'dim_channel', 'not_null_channel_name', (SELECT count(*) FROM dim_channel WHERE channel_name IS NULL)
UNION ALL SELECT 'fact_sales', 'not_null_sales_key', (SELECT count(*) FROM fact_sales WHERE sales_key IS NULL)
UNION ALL SELECT 'fact_sales', 'not_null_channel_key', (SELECT count(*) FROM fact_sales WHERE channel_key IS NULL)
UNION ALL SELECT 'fact_sales', 'not_null_bought_date_key', (SELECT count(*) FROM fact_sales WHERE bought_date_key IS NULL)
UNION ALL SELECT 'fact_sales', 'not_null_customer_key', (SELECT count(*) FROM fact_sales WHERE customer_key IS NULL)
UNION ALL SELECT 'fact_sales', 'not_null_geography_key', (SELECT count(*) FROM fact_sales WHERE geography_key IS NULL)
UNION ALL SELECT 'fact_sales', 'not_null_product_key', (SELECT count(*) FROM fact_sales WHERE product_key IS NULL)
UNION ALL SELECT 'fact_sales', 'not_null_qty', (SELECT count(*) FROM fact_sales WHERE qty IS NULL)
UNION ALL SELECT 'fact_sales', 'not_null_total_amount', (SELECT count(*) FROM fact_sales WHERE total_amount IS NULL)
UNION ALL SELECT 'dim_sales_agent', 'not_null_sales_agent_key', (SELECT count(*) FROM dim_sales_agent WHERE sales_agent_key IS NULL)
UNION ALL SELECT 'dim_customer', 'not_null_customer_key', (SELECT count(*) FROM dim_customer WHERE customer_key IS NULL)
UNION ALL SELECT 'dim_customer', 'not_null_customer_email', (SELECT count(*) FROM dim_customer WHERE customer_email IS NULL)
UNION ALL SELECT 'dim_geography', 'not_null_geography_key', (SELECT count(*) FROM dim_geography WHERE geography_key IS NULL)
UNION ALL SELECT 'dim_product', 'not_null_product_key', (SELECT count(*) FROM dim_product WHERE product_key IS NULL)
UNION ALL SELECT 'dim_date', 'not_null_date_key', (SELECT count(*) FROM dim_date WHERE date_key IS NULL)
UNION ALL SELECT 'dim_date', 'not_null_date_value', (SELECT count(*) FROM dim_date WHERE date_value IS NULL)
UNION ALL SELECT 'dim_channel', 'accepted_values_channel_name', (SELECT count(DISTINCT channel_name) FROM dim_channel WHERE channel_name NOT IN ('in-store', 'web', 'mobile app'))
UNION ALL SELECT 'dim_product', 'price_positive', (SELECT count(*) FROM dim_product WHERE product_price <= 0)
UNION ALL SELECT 'dim_sales_agent', 'commission_pct_valid', (SELECT count(*) FROM dim_sales_agent WHERE commission_pct < 0 OR commission_pct > 1)
UNION ALL SELECT 'fact_sales', 'commission_null_iff_direct', (SELECT count(*) FROM fact_sales WHERE (sales_agent_key = 0 AND commissionpct IS NOT NULL) OR (sales_agent_key <> 0 AND commissionpct IS NULL))
UNION ALL SELECT 'fact_sales', 'grain', (SELECT CASE WHEN max(n) > 1 THEN 1 ELSE 0 END FROM (SELECT count(*) AS n FROM fact_sales GROUP BY sales_key))
UNION ALL SELECT 'fact_sales', 'amount_positive', (SELECT count(*) FROM fact_sales WHERE total_amount <= 0)
