SELECT sales_agent_key, month_key, CAST(revenue AS DOUBLE) AS revenue,
       CAST(sum(revenue) OVER (PARTITION BY sales_agent_key ORDER BY month_key
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_revenue
FROM (
    SELECT sales_agent_key, CAST(bought_date_key // 100 AS VARCHAR) AS month_key,
           round(sum(CAST(total_amount AS DECIMAL(28,10))), 2) AS revenue
    FROM fact_sales WHERE bought_date_key IS NOT NULL
    GROUP BY 1, 2
)
