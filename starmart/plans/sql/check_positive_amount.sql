SELECT * FROM fact_sales WHERE total_amount <= 0
