SELECT CAST(floor(bought_date_key / 100) AS INTEGER) AS sale_month, check_name, count(*) AS rows, count(*) FILTER (failed) AS failures
FROM (
    SELECT 'not_null_sales_key', bought_date_key, sales_key IS NULL FROM fact_sales
    UNION ALL SELECT 'not_null_channel_key', bought_date_key, channel_key IS NULL FROM fact_sales
    UNION ALL SELECT 'not_null_bought_date_key', bought_date_key, bought_date_key IS NULL FROM fact_sales
    UNION ALL SELECT 'not_null_customer_key', bought_date_key, customer_key IS NULL FROM fact_sales
    UNION ALL SELECT 'not_null_geography_key', bought_date_key, geography_key IS NULL FROM fact_sales
    UNION ALL SELECT 'not_null_product_key', bought_date_key, product_key IS NULL FROM fact_sales
    UNION ALL SELECT 'not_null_qty', bought_date_key, qty IS NULL FROM fact_sales
    UNION ALL SELECT 'not_null_total_amount', bought_date_key, total_amount IS NULL FROM fact_sales
    UNION ALL SELECT 'amount_positive', bought_date_key, total_amount <= 0 FROM fact_sales
    UNION ALL SELECT 'commission_null_iff_direct', bought_date_key, (sales_agent_key = 0) = (commissionpct IS NOT NULL) FROM fact_sales
) AS c(check_name, bought_date_key, failed)
GROUP BY ALL
