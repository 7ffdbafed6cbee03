SELECT product_name, qty, total_amount, sales_channel,
       customer.firstname AS customer_first_name, customer.lastname AS customer_last_name,
       customer.email AS customer_email, customer.phone AS customer_phone,
       customer.address AS customer_address, customer.city AS customer_city,
       customer.country AS customer_country, customer.postal AS customer_postal_code,
       series_city, created_date, reseller_id, transaction_id,
       TIMESTAMP '2024-01-01 00:00:00' AS loaded_timestamp
FROM reseller_nested_sales
