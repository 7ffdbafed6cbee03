SELECT source, field, value, count(*) AS rows,
       bool_or(near) AS near_match
FROM (
    SELECT 'reseller_flat_sales' AS source, 'product' AS field, f.product_name AS value,
           EXISTS (SELECT 1 FROM products p WHERE lower(trim(p.name)) = lower(trim(f.product_name))) AS near
    FROM reseller_flat_sales f
    WHERE f.product_name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.name = f.product_name)
    UNION ALL
    SELECT 'reseller_flat_sales', 'channel', f.sales_channel,
           EXISTS (SELECT 1 FROM channels c WHERE lower(trim(c.channel_name)) = lower(trim(f.sales_channel)))
    FROM reseller_flat_sales f
    WHERE f.sales_channel IS NOT NULL AND NOT EXISTS (SELECT 1 FROM channels c WHERE c.channel_name = f.sales_channel)
    UNION ALL
    SELECT 'reseller_nested_sales', 'product', n.product_name,
           EXISTS (SELECT 1 FROM products p WHERE lower(trim(p.name)) = lower(trim(n.product_name)))
    FROM reseller_nested_sales n
    WHERE n.product_name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.name = n.product_name)
    UNION ALL
    SELECT 'reseller_nested_sales', 'channel', n.sales_channel,
           EXISTS (SELECT 1 FROM channels c WHERE lower(trim(c.channel_name)) = lower(trim(n.sales_channel)))
    FROM reseller_nested_sales n
    WHERE n.sales_channel IS NOT NULL AND NOT EXISTS (SELECT 1 FROM channels c WHERE c.channel_name = n.sales_channel)
)
GROUP BY 1, 2, 3
