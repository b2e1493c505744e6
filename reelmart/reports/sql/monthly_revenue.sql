-- uses: loaded_payments
SELECT year(payment_date)::INT AS year, quarter(payment_date)::INT AS quarter,
       month(payment_date)::INT AS month_number, monthname(payment_date) AS month_name,
       sum(amount)::DECIMAL(22, 2) AS total_revenue, count(*) AS total_payments
FROM loaded_payments
WHERE payment_date IS NOT NULL
GROUP BY ALL
ORDER BY ALL
