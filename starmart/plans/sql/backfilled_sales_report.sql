SELECT source, strftime(d, '%Y%m') AS month_key, count(*) AS rows,
       CAST(round(sum(CAST(amount AS DECIMAL(28,10))), 2) AS DOUBLE) AS amount
FROM (
    SELECT 'direct_sales' AS source, CAST(bought_date AS DATE) AS d, amount FROM direct_sales
    UNION ALL SELECT 'reseller_flat_sales', CAST(created_date AS DATE), total_amount FROM reseller_flat_sales
    UNION ALL SELECT 'reseller_nested_sales', CAST(created_date AS DATE), total_amount FROM reseller_nested_sales
)
WHERE d < DATE '2019-01-01'
GROUP BY 1, 2
