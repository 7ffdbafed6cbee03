SELECT t.quarter_key, CAST(t.rank AS INTEGER) AS rank, t.product_key, p.product_name, t.revenue
FROM (
    SELECT quarter_key, product_key, revenue,
           row_number() OVER (PARTITION BY quarter_key ORDER BY revenue DESC, product_key ASC) AS rank
    FROM (
        SELECT d.quarter_key, f.product_key,
               CAST(round(sum(CAST(f.total_amount AS DECIMAL(28,10))), 2) AS DOUBLE) AS revenue
        FROM fact_sales f LEFT JOIN dim_date d ON f.bought_date_key = d.date_key
        WHERE f.product_key IS NOT NULL AND f.bought_date_key IS NOT NULL
        GROUP BY 1, 2
    )
) t LEFT JOIN dim_product p ON t.product_key = p.product_key
WHERE t.rank <= 10
