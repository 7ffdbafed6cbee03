SELECT reseller_id, customer_email, min(customer_first_name) AS customer_first_name,
       min(customer_last_name) AS customer_last_name, min(customer_phone) AS customer_phone,
       min(customer_address) AS customer_address, min(customer_city) AS customer_city,
       min(customer_country) AS customer_country, min(customer_postal_code) AS customer_postal_code,
       count(*) AS sales
FROM reseller_customer_rows
GROUP BY reseller_id, customer_email
