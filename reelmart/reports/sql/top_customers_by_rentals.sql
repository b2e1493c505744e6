-- uses: loaded_rentals, dim_customer
SELECT customer_id, full_name AS customer_name, city, country, active_status, count(*) AS total_rentals
FROM loaded_rentals JOIN dim_customer USING (customer_id)
GROUP BY ALL
ORDER BY total_rentals DESC, customer_id
LIMIT 10
