-- uses: fact_payment_strict, dim_film_strict
SELECT film_id, title, rental_rate, rating, sum(payment_amount)::DECIMAL(22, 2) AS total_revenue,
       count(*) AS total_payments
FROM fact_payment_strict JOIN dim_film_strict USING (film_key)
GROUP BY ALL
ORDER BY total_revenue DESC, film_id
LIMIT 10
