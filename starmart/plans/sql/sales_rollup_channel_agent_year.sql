SELECT CAST(CASE grouping(d.year_key, f.sales_agent_key, c.channel_name)
                 WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
       d.year_key, f.sales_agent_key, c.channel_name, count(*) AS sales,
       CAST(round(sum(CAST(f.total_amount AS DECIMAL(28,10))), 2) AS DOUBLE) AS revenue
FROM fact_sales f
LEFT JOIN dim_date d ON f.bought_date_key = d.date_key
LEFT JOIN dim_channel c ON f.channel_key = c.channel_key
GROUP BY ROLLUP (d.year_key, f.sales_agent_key, c.channel_name)
