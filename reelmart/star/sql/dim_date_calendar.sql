-- uses: trading_days
WITH days AS (
    SELECT unnest(generate_series(min(full_date), max(full_date), INTERVAL 1 DAY))::DATE AS full_date FROM trading_days
)
SELECT strftime(full_date, '%Y%m%d')::INT AS date_key,
       full_date,
       (dayofweek(full_date) + 1)::INT AS day_of_week,
       dayname(full_date) AS day_name,
       day(full_date)::INT AS day_of_month,
       month(full_date)::INT AS month_number,
       monthname(full_date) AS month_name,
       quarter(full_date)::INT AS quarter,
       year(full_date)::INT AS year,
       (isodow(full_date) >= 6)::INT AS is_weekend
FROM days
UNION ALL BY NAME
SELECT -1 AS date_key, 'Not Yet Returned' AS day_name
