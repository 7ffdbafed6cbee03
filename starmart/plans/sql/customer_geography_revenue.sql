SELECT c.customer_country, g.country_name AS card_country, count(*) AS sales, CAST(sum(f.qty) AS BIGINT) AS units,
       CAST(round(sum(CAST(f.total_amount AS DECIMAL(28,10))), 2) AS DOUBLE) AS revenue
FROM fact_sales f
LEFT JOIN dim_customer c ON f.customer_key = c.customer_key
LEFT JOIN dim_geography g ON f.geography_key = g.geography_key
GROUP BY 1, 2
