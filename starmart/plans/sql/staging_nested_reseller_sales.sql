SELECT md5(concat_ws('-', COALESCE(CAST(n.reseller_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
                          COALESCE(n.customer.email, '_dbt_utils_surrogate_key_null_'))) AS customer_key,
       n.transaction_id, n.product_name, p.product_key, c.channel_key, n.reseller_id,
       CAST(strftime(CAST(n.created_date AS DATE), '%Y%m%d') AS INTEGER) AS bought_date_key,
       CAST(n.total_amount AS DECIMAL(18,3)) AS total_amount, CAST(n.qty AS INTEGER) AS quantity,
       CAST(p.product_price AS DECIMAL(18,3)) AS product_price, p.geography_key,
       a.commission_pct * CAST(n.total_amount AS DECIMAL(18,3)) AS commissionpaid,
       a.commission_pct AS commissionpct,
       TIMESTAMP '2024-01-01 00:00:00' AS loaded_timestamp,
       n.created_date
FROM reseller_nested_sales n
LEFT JOIN (SELECT DISTINCT ON (product_name) * FROM dim_product ORDER BY product_name, product_key) p ON n.product_name = p.product_name
LEFT JOIN (SELECT DISTINCT ON (channel_name) * FROM dim_channel ORDER BY channel_name, channel_key) c ON n.sales_channel = c.channel_name
LEFT JOIN dim_sales_agent a ON n.reseller_id = a.original_reseller_id
