-- uses: loaded_payments, dim_film
SELECT film_id, title, rental_rate, rating, sum(amount)::DECIMAL(22, 2) AS total_revenue, count(*) AS total_payments
FROM loaded_payments JOIN dim_film USING (film_id)
GROUP BY ALL
ORDER BY total_revenue DESC, film_id
LIMIT 10
