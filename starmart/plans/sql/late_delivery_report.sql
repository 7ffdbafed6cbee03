SELECT * FROM (
WITH sales AS (
  SELECT 'direct_sales' AS source, NULL AS reseller_id, transaction_id, min(CAST(bought_date AS DATE)) AS sold FROM direct_sales GROUP BY ALL
  UNION ALL
  SELECT 'reseller_flat_sales', reseller_id, transaction_id, min(CAST(created_date AS DATE)) FROM reseller_flat_sales GROUP BY ALL
  UNION ALL
  SELECT 'reseller_nested_sales', reseller_id, transaction_id, min(CAST(created_date AS DATE)) FROM reseller_nested_sales GROUP BY ALL
), logged AS (
  SELECT 'direct_sales' AS source, NULL AS reseller_id, transaction_id, arrived_at FROM direct_arrivals
  UNION ALL
  SELECT 'reseller_flat_sales', reseller_id, transaction_id, arrived_at FROM flat_feed_arrivals
  UNION ALL
  SELECT 'reseller_nested_sales', reseller_id, transaction_id, arrived_at FROM nested_feed_arrivals
), first_arrivals AS (
  SELECT source, reseller_id, transaction_id, CAST(min(arrived_at) AS DATE) AS arrived FROM logged GROUP BY ALL
), delays AS (
  SELECT s.source, strftime(s.sold, '%Y%m') AS month_key, a.arrived, a.arrived - s.sold AS delay
  FROM sales s LEFT JOIN first_arrivals a
    ON s.source = a.source AND s.reseller_id IS NOT DISTINCT FROM a.reseller_id AND s.transaction_id IS NOT DISTINCT FROM a.transaction_id
)
SELECT source, month_key, count(*) AS sales, count(*) - count(arrived) AS unlogged, avg(delay) AS avg_days,
       CAST(quantile_disc(delay, 0.5) AS INTEGER) AS median_days, CAST(quantile_disc(delay, 0.9) AS INTEGER) AS p90_days,
       CAST(max(delay) AS INTEGER) AS max_days
FROM delays
GROUP BY 1, 2
)
