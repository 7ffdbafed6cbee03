SELECT md5(concat_ws('-', COALESCE(CAST(f.reseller_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
                          COALESCE(f.customer_email, '_dbt_utils_surrogate_key_null_'))) AS customer_key,
       f.transaction_id, p.product_key, c.channel_key, f.reseller_id,
       CAST(strftime(CAST(f.created_date AS DATE), '%Y%m%d') AS INTEGER) AS bought_date_key,
       CAST(f.total_amount AS DECIMAL(18,3)) AS total_amount, CAST(f.quantity AS INTEGER) AS quantity,
       CAST(p.product_price AS DECIMAL(18,3)) AS product_price, p.geography_key,
       a.commission_pct * CAST(f.total_amount AS DECIMAL(18,3)) AS commissionpaid,
       a.commission_pct AS commissionpct,
       TIMESTAMP '2024-01-01 00:00:00' AS loaded_timestamp
FROM reseller_flat_sales f
LEFT JOIN (SELECT DISTINCT ON (product_name) * FROM dim_product ORDER BY product_name, product_key) p ON f.product_name = p.product_name
LEFT JOIN (SELECT DISTINCT ON (channel_name) * FROM dim_channel ORDER BY channel_name, channel_key) c ON f.sales_channel = c.channel_name
LEFT JOIN dim_sales_agent a ON f.reseller_id = a.original_reseller_id
