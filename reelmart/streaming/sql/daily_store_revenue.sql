-- uses: loaded_payments
SELECT store_id, payment_date::DATE AS payment_day, sum(amount)::DECIMAL(22, 2) AS total_revenue,
       count(*) AS total_payments
FROM loaded_payments SEMI JOIN stores USING (store_id)
WHERE payment_date IS NOT NULL
GROUP BY ALL
