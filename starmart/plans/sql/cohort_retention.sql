SELECT strftime(make_date(CAST(cohort // 12 AS INTEGER), CAST(cohort % 12 + 1 AS INTEGER), 1), '%Y%m') AS cohort_month,
       CAST(m - cohort AS INTEGER) AS month_offset, count(*) AS customers
FROM (
    SELECT customer_key, m, min(m) OVER (PARTITION BY customer_key) AS cohort
    FROM (
        SELECT DISTINCT customer_key, (bought_date_key // 10000) * 12 + (bought_date_key // 100) % 100 - 1 AS m
        FROM fact_sales WHERE bought_date_key IS NOT NULL
    )
)
GROUP BY 1, 2
