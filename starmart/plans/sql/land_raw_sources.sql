SELECT 'direct_sales' AS table_name, count(*) AS landed_rows FROM direct_sales
UNION ALL SELECT 'customers', count(*) FROM customers
UNION ALL SELECT 'reseller_flat_sales', count(*) FROM reseller_flat_sales
UNION ALL SELECT 'reseller_nested_sales', count(*) FROM reseller_nested_sales
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'resellers', count(*) FROM resellers
UNION ALL SELECT 'channels', count(*) FROM channels
UNION ALL SELECT 'geography', count(*) FROM geography
