SELECT * FROM (
    WITH sale_dates AS (
        SELECT TRY_CAST(bought_date AS DATE) AS d FROM direct_sales
        UNION ALL SELECT TRY_CAST(created_date AS DATE) FROM reseller_flat_sales
        UNION ALL SELECT TRY_CAST(created_date AS DATE) FROM reseller_nested_sales
    ),
    bounds AS (
        SELECT make_date(CAST(year(min(d)) AS INTEGER), 1, 1) AS lo,
               make_date(CAST(year(max(d)) AS INTEGER) + 1, 1, 1) AS hi
        FROM sale_dates
    )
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
    FROM (SELECT CAST(r.range AS DATE) AS d
          FROM bounds, range(bounds.lo, bounds.hi, INTERVAL 1 DAY) AS r(range))
)
