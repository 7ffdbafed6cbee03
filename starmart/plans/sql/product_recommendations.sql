, bought AS (SELECT DISTINCT customer_key, product_key FROM fact_sales WHERE qty > 0 AND product_key IS NOT NULL)
SELECT product_key, CAST(rank AS INTEGER) AS rank, also_product_key, customers, customers / buyers AS share
FROM (
    SELECT a.product_key, b.product_key AS also_product_key, count(*) AS customers,
           row_number() OVER (PARTITION BY a.product_key ORDER BY count(*) DESC, b.product_key) AS rank
    FROM bought a JOIN bought b ON a.customer_key = b.customer_key AND a.product_key <> b.product_key
    GROUP BY a.product_key, b.product_key
)
JOIN (SELECT product_key, count(*) AS buyers FROM bought GROUP BY ALL) USING (product_key)
WHERE rank <= 10
