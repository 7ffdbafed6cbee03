SELECT f.sales_key, f.transaction_id, f.sales_agent_key, f.product_key, f.bought_date_key, f.qty, f.total_amount,
       p.day AS valid_from, p.price AS valid_price, round(f.total_amount - p.price * f.qty, 2) AS deviation
FROM fact_sales f
ASOF LEFT JOIN (
    SELECT md5(product_id) AS product_key, CAST(valid_from AS DATE) AS day, max(price) AS price
    FROM product_prices GROUP BY ALL
) p ON f.product_key = p.product_key AND strptime(CAST(f.bought_date_key AS VARCHAR), '%Y%m%d') >= p.day
