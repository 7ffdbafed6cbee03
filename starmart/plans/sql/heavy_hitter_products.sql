SELECT h.product_key, p.product_name, h.share_estimate
FROM (
    SELECT product_key, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM fact_sales) AS share_estimate
    FROM fact_sales WHERE product_key IS NOT NULL GROUP BY product_key
) h LEFT JOIN dim_product p ON h.product_key = p.product_key
WHERE h.share_estimate >= 0.01
