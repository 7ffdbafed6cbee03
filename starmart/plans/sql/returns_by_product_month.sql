SELECT r.product_key, p.product_name, r.month_key, r.sales, r.returns, r.units_returned, r.refunded,
       round(r.returns / r.sales, 4) AS return_share
FROM (
    SELECT product_key, CAST(bought_date_key // 100 AS VARCHAR) AS month_key, count(*) AS sales,
           count(*) FILTER (WHERE qty < 0) AS returns,
           CAST(-sum(qty) FILTER (WHERE qty < 0) AS BIGINT) AS units_returned,
           CAST(-round(sum(CAST(total_amount AS DECIMAL(28,10))) FILTER (WHERE qty < 0), 2) AS DOUBLE) AS refunded
    FROM fact_sales
    WHERE product_key IS NOT NULL
    GROUP BY 1, 2
    HAVING count(*) FILTER (WHERE qty < 0) > 0
) r LEFT JOIN dim_product p ON r.product_key = p.product_key
