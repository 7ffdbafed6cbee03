SELECT sales_key, transaction_id, sales_agent_key, product_key, qty, product_price, total_amount,
       product_price * qty AS expected
FROM fact_sales
WHERE product_price IS NOT NULL AND qty IS NOT NULL AND total_amount IS NOT NULL
  AND abs(total_amount - product_price * qty) > 0.001
