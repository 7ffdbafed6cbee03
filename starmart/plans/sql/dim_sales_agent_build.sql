SELECT * FROM dim_sales_agent
