SELECT CAST(bought_date_key // 100 AS INTEGER) AS sale_month, count(*) AS rows
FROM fact_sales
GROUP BY 1
