-- uses: loaded_rentals, loaded_payments, dim_customer
SELECT country, city, count(*) AS unique_customers, sum(rented)::BIGINT AS total_rentals,
       coalesce(sum(paid), 0)::DECIMAL(22, 2) AS total_revenue
FROM dim_customer
JOIN (SELECT customer_id, count(*) AS rented FROM loaded_rentals GROUP BY ALL) USING (customer_id)
LEFT JOIN (SELECT customer_id, sum(amount) AS paid FROM loaded_payments GROUP BY ALL) USING (customer_id)
GROUP BY ALL
ORDER BY total_rentals DESC, country, city
LIMIT 15
