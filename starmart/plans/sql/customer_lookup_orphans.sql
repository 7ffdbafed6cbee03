SELECT f.sales_key, f.transaction_id, f.sales_agent_key, f.customer_key
FROM fact_sales f
WHERE NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_key = f.customer_key)
  AND f.customer_key IS NOT NULL
