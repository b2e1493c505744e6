-- uses: fact_rental_strict, dim_film_strict
WITH returned AS (
    SELECT film_key, count(days_overdue) AS total_rentals, count(*) FILTER (days_overdue > 0) AS late_returns,
           sum(days_overdue) AS days
    FROM fact_rental_strict
    GROUP BY ALL
)
SELECT film_id,
       title,
       rental_duration_days AS allowed_days,
       total_rentals,
       late_returns,
       ((20000 * late_returns + total_rentals) // (2 * total_rentals) * 0.01)::DECIMAL(5, 2) AS late_return_pct,
       ((200 * days + total_rentals) // (2 * total_rentals) * 0.01)::DECIMAL(12, 2) AS avg_days_overdue
FROM returned JOIN dim_film_strict USING (film_key)
WHERE late_returns > 0
ORDER BY late_return_pct DESC, film_id
LIMIT 10
