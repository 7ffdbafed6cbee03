-- The star schema of a first load, as DuckDB common table expressions over
-- the source tables.  Report queries are written against these names.
-- KEY(a, b) = md5(concat_ws('-', coalesce(a, marker), coalesce(b, marker))).
dim_geography AS (
    SELECT CAST(id AS INTEGER) AS geography_key, countryname AS country_name,
           cityname AS city_name, regionname AS region_name
    FROM geography
),
dim_channel AS (
    SELECT CAST(channel_id AS INTEGER) AS channel_key, channel_name,
           CAST(channel_id AS INTEGER) AS original_channel_id
    FROM channels
),
dim_sales_agent AS (
    SELECT CAST(reseller_id AS INTEGER) AS sales_agent_key, reseller_name,
           CAST(reseller_id AS INTEGER) AS original_reseller_id, commission_pct
    FROM (
        SELECT *, row_number() OVER (PARTITION BY reseller_id
                                     ORDER BY reseller_name, commission_pct) AS rn
        FROM resellers
    ) WHERE rn = 1
    UNION ALL
    SELECT 0, 'Direct Sales', 0, CAST(NULL AS DOUBLE)
),
dim_product AS (
    SELECT product_key, product_name, geography_key, original_product_id, product_price
    FROM (
        SELECT md5(COALESCE(p.product_id, '_dbt_utils_surrogate_key_null_')) AS product_key,
               p.name AS product_name, g.id AS geography_key,
               p.product_id AS original_product_id, p.price AS product_price,
               row_number() OVER (PARTITION BY p.product_id
                                  ORDER BY p.name, p.city, p.price, g.id) AS rn
        FROM products p LEFT JOIN geography g ON g.cityname = p.city
    ) WHERE rn = 1
),
reseller_customer_rows AS (
    SELECT 'flat' AS feed, reseller_id, customer_first_name, customer_last_name, customer_email,
           customer_phone, customer_address, customer_city, customer_country, customer_postal_code
    FROM reseller_flat_sales
    UNION ALL
    SELECT 'nested', reseller_id, customer.firstname, customer.lastname, customer.email,
           customer.phone, customer.address, customer.city, customer.country, customer.postal
    FROM reseller_nested_sales
),
dim_customer AS (
    SELECT c.customer_key, c.original_customer_id, c.customer_first_name, c.customer_last_name,
           c.customer_email, c.customer_phone, c.customer_address, c.customer_city,
           c.customer_country, c.customer_postal_code, a.sales_agent_key
    FROM (
        SELECT md5(concat_ws('-', '0', COALESCE(CAST(customer_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS customer_key,
               customer_id AS original_customer_id, first_name AS customer_first_name,
               last_name AS customer_last_name, email AS customer_email,
               phone_number AS customer_phone, address AS customer_address, city AS customer_city,
               country AS customer_country, postal_code AS customer_postal_code,
               CAST(0 AS BIGINT) AS reseller_id
        FROM customers
        UNION ALL
        SELECT md5(concat_ws('-', COALESCE(CAST(reseller_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
                                  COALESCE(customer_email, '_dbt_utils_surrogate_key_null_'))),
               CAST(NULL AS BIGINT), min(customer_first_name), min(customer_last_name), customer_email,
               min(customer_phone), min(customer_address), min(customer_city), min(customer_country),
               min(customer_postal_code), reseller_id
        FROM reseller_customer_rows
        GROUP BY feed, reseller_id, customer_email
    ) c
    LEFT JOIN dim_sales_agent a ON c.reseller_id = a.original_reseller_id
),
staging_transactions AS (
    SELECT md5(concat_ws('-', '0', COALESCE(CAST(d.customer_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS customer_key,
           d.transaction_id, p.product_key, c.channel_key, CAST(0 AS BIGINT) AS reseller_id,
           CAST(strftime(CAST(d.bought_date AS DATE), '%Y%m%d') AS INTEGER) AS bought_date_key,
           d.amount AS total_amount, CAST(d.qty AS INTEGER) AS qty, p.product_price, p.geography_key,
           CAST(NULL AS DOUBLE) AS commissionpaid, CAST(NULL AS DOUBLE) AS commissionpct
    FROM direct_sales d
    LEFT JOIN dim_product p ON d.product_id = p.original_product_id
    LEFT JOIN dim_channel c ON d.channel_id = c.channel_key
    UNION ALL
    SELECT md5(concat_ws('-', COALESCE(CAST(f.reseller_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
                              COALESCE(f.customer_email, '_dbt_utils_surrogate_key_null_'))),
           f.transaction_id, p.product_key, c.channel_key, f.reseller_id,
           CAST(strftime(CAST(f.created_date AS DATE), '%Y%m%d') AS INTEGER),
           CAST(CAST(f.total_amount AS DECIMAL(18,3)) AS DOUBLE), CAST(f.quantity AS INTEGER),
           CAST(CAST(p.product_price AS DECIMAL(18,3)) AS DOUBLE), p.geography_key,
           a.commission_pct * CAST(f.total_amount AS DECIMAL(18,3)), a.commission_pct
    FROM reseller_flat_sales f
    LEFT JOIN (SELECT DISTINCT ON (product_name) * FROM dim_product ORDER BY product_name, product_key) p ON f.product_name = p.product_name
    LEFT JOIN (SELECT DISTINCT ON (channel_name) * FROM dim_channel ORDER BY channel_name, channel_key) c ON f.sales_channel = c.channel_name
    LEFT JOIN dim_sales_agent a ON f.reseller_id = a.original_reseller_id
    UNION ALL
    SELECT md5(concat_ws('-', COALESCE(CAST(n.reseller_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
                              COALESCE(n.customer.email, '_dbt_utils_surrogate_key_null_'))),
           n.transaction_id, p.product_key, c.channel_key, n.reseller_id,
           CAST(strftime(CAST(n.created_date AS DATE), '%Y%m%d') AS INTEGER),
           CAST(CAST(n.total_amount AS DECIMAL(18,3)) AS DOUBLE), CAST(n.qty AS INTEGER),
           CAST(CAST(p.product_price AS DECIMAL(18,3)) AS DOUBLE), p.geography_key,
           a.commission_pct * CAST(n.total_amount AS DECIMAL(18,3)), a.commission_pct
    FROM reseller_nested_sales n
    LEFT JOIN (SELECT DISTINCT ON (product_name) * FROM dim_product ORDER BY product_name, product_key) p ON n.product_name = p.product_name
    LEFT JOIN (SELECT DISTINCT ON (channel_name) * FROM dim_channel ORDER BY channel_name, channel_key) c ON n.sales_channel = c.channel_name
    LEFT JOIN dim_sales_agent a ON n.reseller_id = a.original_reseller_id
),
fact_sales AS (
    SELECT md5(concat_ws('-', COALESCE(CAST(a.sales_agent_key AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
                              COALESCE(CAST(s.transaction_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS sales_key,
           s.channel_key, s.bought_date_key, s.commissionpaid, s.commissionpct, s.customer_key,
           s.geography_key, s.product_key, s.product_price, s.qty, s.total_amount,
           s.transaction_id, a.sales_agent_key
    FROM staging_transactions s
    LEFT JOIN dim_sales_agent a ON s.reseller_id = a.original_reseller_id
),
dim_date AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS date_value,
           CAST(dayofyear(d) AS BIGINT) AS day_of_year,
           CAST(isoyear(d) * 100 + weekofyear(d) AS BIGINT) AS week_key,
           CAST(weekofyear(d) AS BIGINT) AS week_of_year,
           CAST(dayofweek(d) AS BIGINT) AS day_of_week,
           CAST(isodow(d) AS BIGINT) AS iso_day_of_week,
           dayname(d) AS day_name,
           CAST(date_trunc('week', d) AS DATE) AS first_day_of_week,
           CAST(date_trunc('week', d) + INTERVAL 6 DAY AS DATE) AS last_day_of_week,
           strftime(d, '%Y%m') AS month_key,
           CAST(month(d) AS BIGINT) AS month_of_year,
           CAST(dayofmonth(d) AS BIGINT) AS day_of_month,
           strftime(d, '%b') AS month_name_short,
           monthname(d) AS month_name,
           CAST(date_trunc('month', d) AS DATE) AS first_day_of_month,
           CAST(last_day(d) AS DATE) AS last_day_of_month,
           CAST(year(d) * 10 + quarter(d) AS INTEGER) AS quarter_key,
           CAST(quarter(d) AS BIGINT) AS quarter_of_year,
           CAST(date_diff('day', date_trunc('quarter', d), d) + 1 AS INTEGER) AS day_of_quarter,
           'Q' || CAST(quarter(d) AS VARCHAR) AS quarter_desc_short,
           'Quarter ' || CAST(quarter(d) AS VARCHAR) AS quarter_desc,
           CAST(date_trunc('quarter', d) AS DATE) AS first_day_of_quarter,
           CAST(last_day(date_trunc('quarter', d) + INTERVAL 2 MONTH) AS DATE) AS last_day_of_quarter,
           CAST(year(d) AS INTEGER) AS year_key,
           CAST(date_trunc('year', d) AS DATE) AS first_day_of_year,
           CAST(last_day(date_trunc('year', d) + INTERVAL 11 MONTH) AS DATE) AS last_day_of_year,
           CAST(floor((dayofmonth(d) - 1) / 7) + 1 AS BIGINT) AS ordinal_weekday_of_month
    FROM (SELECT CAST(range AS DATE) AS d
          FROM range(DATE '2015-01-01', DATE '2030-12-31', INTERVAL 1 DAY))
)
