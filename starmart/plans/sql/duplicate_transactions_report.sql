SELECT source, reseller_id, transaction_id, sum(n) AS copies, count(*) AS versions
FROM (
    SELECT 'direct_sales' AS source, CAST(0 AS BIGINT) AS reseller_id, transaction_id, count(*) AS n
    FROM direct_sales
    GROUP BY transaction_id, customer_id, product_id, amount, qty, channel_id, bought_date
    UNION ALL
    SELECT 'reseller_flat_sales', reseller_id, transaction_id, count(*)
    FROM reseller_flat_sales
    GROUP BY product_name, quantity, total_amount, sales_channel, customer_first_name,
             customer_last_name, customer_email, customer_phone, customer_address, customer_city,
             customer_country, customer_postal_code, series_city, created_date, reseller_id, transaction_id
    UNION ALL
    SELECT 'reseller_nested_sales', reseller_id, transaction_id, count(*)
    FROM reseller_nested_sales
    GROUP BY sale_date, reseller_id, product_name, qty, total_amount, sales_channel, customer,
             date_created, series_city, created_date, transaction_id
)
GROUP BY source, reseller_id, transaction_id
HAVING sum(n) > 1
