SELECT reseller_id, email, count(*) AS variants, sum(n) AS sales
FROM (
    SELECT reseller_id, lower(trim(customer_email)) AS email, customer_email, count(*) AS n
    FROM reseller_customer_rows
    WHERE customer_email IS NOT NULL
    GROUP BY 1, 2, 3
)
GROUP BY reseller_id, email
HAVING count(*) >= 2
