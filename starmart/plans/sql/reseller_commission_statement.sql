SELECT f.sales_agent_key, CAST(f.bought_date_key // 100 AS VARCHAR) AS month_key,
       a.reseller_name, a.commission_pct, count(*) AS sales,
       CAST(round(sum(CAST(f.total_amount AS DECIMAL(28,10))), 2) AS DOUBLE) AS revenue,
       CAST(round(sum(CAST(f.commissionpaid AS DECIMAL(28,10))), 2) AS DOUBLE) AS commission
FROM fact_sales f LEFT JOIN dim_sales_agent a ON f.sales_agent_key = a.sales_agent_key
WHERE f.sales_agent_key IS NOT NULL AND f.sales_agent_key <> 0
GROUP BY 1, 2, 3, 4
