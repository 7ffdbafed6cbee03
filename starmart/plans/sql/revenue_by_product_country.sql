SELECT d.year_key, g.country_name, CAST(sum(f.qty) AS BIGINT) AS units,
       CAST(round(sum(CAST(f.total_amount AS DECIMAL(28,10))), 2) AS DOUBLE) AS revenue,
       count(DISTINCT f.product_key) AS products
FROM fact_sales f
LEFT JOIN dim_date d ON f.bought_date_key = d.date_key
LEFT JOIN dim_geography g ON f.geography_key = g.geography_key
GROUP BY 1, 2
