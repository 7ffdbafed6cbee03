SELECT f.sales_key, f.transaction_id, d.date_value AS sale_date, d.year_key, d.month_key, c.channel_name,
       a.reseller_name AS seller, p.product_name, g.city_name AS card_city, g.country_name AS card_country,
       g.region_name AS card_region, k.customer_city, k.customer_country, f.qty, f.total_amount, f.commissionpaid
FROM fact_sales f
LEFT JOIN dim_date d ON d.date_key = f.bought_date_key
LEFT JOIN dim_channel c USING (channel_key)
LEFT JOIN dim_sales_agent a USING (sales_agent_key)
LEFT JOIN dim_product p USING (product_key)
LEFT JOIN dim_geography g ON g.geography_key = f.geography_key
LEFT JOIN dim_customer k ON k.customer_key = f.customer_key
