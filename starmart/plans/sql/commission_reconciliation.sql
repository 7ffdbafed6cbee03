SELECT sales_agent_key, month_key, reseller_name, commission_pct, revenue, commission,
       CAST(expected AS DOUBLE) AS expected_commission,
       CAST(CAST(commission AS DECIMAL(20,2)) - expected AS DOUBLE) AS difference,
       abs(CAST(commission AS DECIMAL(20,2)) - expected) > 0.01 AS flagged
FROM (
    SELECT *, round(CAST(commission_pct AS DECIMAL(12,6)) * CAST(revenue AS DECIMAL(20,2)), 2) AS expected
    FROM (
        SELECT f.sales_agent_key, CAST(f.bought_date_key // 100 AS VARCHAR) AS month_key,
               a.reseller_name, a.commission_pct,
               CAST(round(sum(CAST(f.total_amount AS DECIMAL(28,10))), 2) AS DOUBLE) AS revenue,
               CAST(round(sum(CAST(f.commissionpaid AS DECIMAL(28,10))), 2) AS DOUBLE) AS commission
        FROM fact_sales f LEFT JOIN dim_sales_agent a ON f.sales_agent_key = a.sales_agent_key
        WHERE f.sales_agent_key IS NOT NULL AND f.sales_agent_key <> 0
        GROUP BY 1, 2, 3, 4
    )
)
