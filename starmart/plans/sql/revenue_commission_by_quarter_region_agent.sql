SELECT d.quarter_key, g.region_name, f.sales_agent_key, a.reseller_name, count(*) AS sales,
       CAST(round(sum(CAST(f.total_amount AS DECIMAL(28,10))), 2) AS DOUBLE) AS revenue,
       CAST(round(sum(CAST(f.commissionpaid AS DECIMAL(28,10))), 2) AS DOUBLE) AS commission
FROM fact_sales f
LEFT JOIN dim_date d ON f.bought_date_key = d.date_key
LEFT JOIN dim_geography g ON f.geography_key = g.geography_key
LEFT JOIN dim_sales_agent a ON f.sales_agent_key = a.sales_agent_key
GROUP BY d.quarter_key, g.region_name, f.sales_agent_key, a.reseller_name
