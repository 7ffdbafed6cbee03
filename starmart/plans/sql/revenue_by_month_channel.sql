SELECT CAST(f.bought_date_key // 100 AS VARCHAR) AS month_key, c.channel_name,
       count(*) AS sales, CAST(sum(f.qty) AS BIGINT) AS units,
       CAST(round(sum(CAST(f.total_amount AS DECIMAL(28,10))), 2) AS DOUBLE) AS revenue
FROM fact_sales f LEFT JOIN dim_channel c ON f.channel_key = c.channel_key
WHERE f.sales_agent_key = 0
GROUP BY 1, 2
