-- uses: trading_days, loaded_rentals, loaded_payments
SELECT (SELECT min(full_date) FROM trading_days) AS first_date,
       (SELECT max(full_date) FROM trading_days) AS last_date,
       count(return_date) AS returned_count,
       count(*) - count(return_date) AS unreturned_count,
       count(*) FILTER (is_late) AS late_count,
       (SELECT coalesce(sum(amount), 0) FROM loaded_payments)::DECIMAL(22, 2) AS total_revenue
FROM loaded_rentals
