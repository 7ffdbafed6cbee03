SELECT * FROM dim_product WHERE product_price <= 0
