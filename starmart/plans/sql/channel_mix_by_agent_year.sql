SELECT sales_agent_key, year_key, channel_name, sales,
       CAST(round(revenue, 2) AS DOUBLE) AS revenue,
       round(sales / sum(sales) OVER (PARTITION BY sales_agent_key, year_key), 4) AS sales_share,
       round(CAST(revenue AS DOUBLE) / nullif(CAST(sum(revenue) OVER (PARTITION BY sales_agent_key, year_key) AS DOUBLE), 0), 4) AS revenue_share
FROM (
    SELECT f.sales_agent_key, d.year_key, c.channel_name, count(*) AS sales,
           sum(CAST(f.total_amount AS DECIMAL(28,10))) AS revenue
    FROM fact_sales f
    LEFT JOIN dim_date d ON f.bought_date_key = d.date_key
    LEFT JOIN dim_channel c ON f.channel_key = c.channel_key
    GROUP BY 1, 2, 3
)
