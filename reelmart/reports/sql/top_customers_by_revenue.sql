-- uses: loaded_payments, dim_customer
SELECT customer_id, full_name AS customer_name, city, country, active_status,
       sum(amount)::DECIMAL(22, 2) AS total_revenue, count(*) AS total_payments
FROM loaded_payments JOIN dim_customer USING (customer_id)
GROUP BY ALL
ORDER BY total_revenue DESC, customer_id
LIMIT 10
