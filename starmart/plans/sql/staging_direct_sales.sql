SELECT md5(concat_ws('-', '0', COALESCE(CAST(d.customer_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS customer_key,
       d.transaction_id, p.product_key, c.channel_key, CAST(0 AS BIGINT) AS reseller_id,
       CAST(strftime(CAST(d.bought_date AS DATE), '%Y%m%d') AS INTEGER) AS bought_date_key,
       d.amount AS total_amount, CAST(d.qty AS INTEGER) AS qty, p.product_price, p.geography_key,
       CAST(NULL AS DOUBLE) AS commissionpaid, CAST(NULL AS DOUBLE) AS commissionpct,
       TIMESTAMP '2024-01-01 00:00:00' AS loaded_timestamp
FROM direct_sales d
LEFT JOIN dim_product p ON d.product_id = p.original_product_id
LEFT JOIN dim_channel c ON d.channel_id = c.channel_key
