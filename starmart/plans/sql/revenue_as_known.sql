SELECT * FROM (
WITH sales AS (
  SELECT 1 AS feed, 0 AS reseller_id, transaction_id, qty, amount, CAST(bought_date AS DATE) AS sold FROM direct_sales
  UNION ALL SELECT 2, reseller_id, transaction_id, quantity, total_amount, CAST(created_date AS DATE) FROM reseller_flat_sales
  UNION ALL SELECT 3, reseller_id, transaction_id, qty, total_amount, CAST(created_date AS DATE) FROM reseller_nested_sales
), logged AS (
  SELECT feed, reseller_id, transaction_id, qty, min(CAST(arrived_at AS TIMESTAMP)) AS arrived
  FROM (SELECT 1 AS feed, 0 AS reseller_id, transaction_id, qty, arrived_at FROM direct_arrivals
        UNION ALL SELECT 2, reseller_id, transaction_id, qty, arrived_at FROM flat_feed_arrivals
        UNION ALL SELECT 3, reseller_id, transaction_id, qty, arrived_at FROM nested_feed_arrivals)
  WHERE arrived_at IS NOT NULL GROUP BY ALL
), versions AS (
  SELECT DISTINCT ON (s.feed, s.reseller_id, s.transaction_id, s.qty) s.*, l.arrived
  FROM sales s JOIN logged l ON l.feed = s.feed AND l.reseller_id IS NOT DISTINCT FROM s.reseller_id
    AND l.transaction_id IS NOT DISTINCT FROM s.transaction_id AND l.qty IS NOT DISTINCT FROM s.qty
  ORDER BY s.feed, s.reseller_id, s.transaction_id, s.qty, s.amount DESC NULLS LAST, s.sold DESC NULLS LAST
), months AS (
  SELECT unnest(generate_series(date_trunc('month', min(arrived)), date_trunc('month', max(arrived)), INTERVAL 1 MONTH)) AS known FROM versions
), standing AS (
  SELECT DISTINCT ON (known, feed, reseller_id, transaction_id) known, sold, amount
  FROM months JOIN versions ON arrived < known + INTERVAL 1 MONTH
  ORDER BY known, feed, reseller_id, transaction_id, arrived DESC, qty DESC NULLS LAST
)
SELECT strftime(sold, '%Y%m') AS sale_month, strftime(known, '%Y%m') AS known_month, count(*) AS sales,
       CAST(round(sum(CAST(amount AS DECIMAL(28,10))), 2) AS DOUBLE) AS revenue
FROM standing GROUP BY ALL
)
