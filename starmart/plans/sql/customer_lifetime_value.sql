SELECT customer_key, min(bought_date_key) AS first_date_key, max(bought_date_key) AS last_date_key,
       count(*) AS sales, CAST(sum(qty) AS BIGINT) AS units,
       CAST(round(sum(CAST(total_amount AS DECIMAL(28,10))), 2) AS DOUBLE) AS revenue
FROM fact_sales
GROUP BY customer_key
