SELECT d.iso_day_of_week, c.channel_name, d.day_name, count(*) AS sales,
       CAST(round(sum(CAST(f.total_amount AS DECIMAL(28,10))), 2) AS DOUBLE) AS revenue
FROM fact_sales f
LEFT JOIN dim_date d ON f.bought_date_key = d.date_key
LEFT JOIN dim_channel c ON f.channel_key = c.channel_key
WHERE f.bought_date_key IS NOT NULL
GROUP BY 1, 2, 3
