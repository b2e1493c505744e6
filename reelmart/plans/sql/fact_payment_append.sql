-- uses: loaded_payments
SELECT coalesce(strftime(payment_date, '%Y%m')::INT, -1) AS month_key,
       count(*) FILTER (last_update < TIMESTAMP '2024-07-01') AS rows_before,
       count(*) FILTER (last_update >= TIMESTAMP '2024-07-01') AS rows_appended,
       sum(amount)::DECIMAL(22, 2) AS total_amount
FROM loaded_payments
GROUP BY ALL
