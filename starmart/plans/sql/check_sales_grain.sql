SELECT sales_key, count(*) AS n FROM fact_sales GROUP BY sales_key HAVING count(*) > 1
ORDER BY sales_key NULLS FIRST LIMIT 1
