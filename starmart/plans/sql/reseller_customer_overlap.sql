SELECT email, count(DISTINCT seller) AS sellers, sum(d) AS direct_customers, sum(r) AS reseller_sales
FROM (
    SELECT lower(trim(email)) AS email, CAST(0 AS BIGINT) AS seller, 1 AS d, 0 AS r FROM customers
    UNION ALL
    SELECT lower(trim(customer_email)), reseller_id, 0, 1 FROM reseller_customer_rows
)
WHERE email IS NOT NULL
GROUP BY email
HAVING count(DISTINCT seller) >= 2
