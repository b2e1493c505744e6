-- uses: loaded_rentals, dim_film
WITH returned AS (
    SELECT film_id, count(*) AS total_rentals, count(*) FILTER (is_late) AS late_returns,
           sum(days_overdue) AS days, count(days_overdue) AS timed
    FROM loaded_rentals
    WHERE return_date IS NOT NULL
    GROUP BY ALL
)
SELECT film_id,
       title,
       rental_duration_days AS allowed_days,
       total_rentals,
       late_returns,
       ((2000 * late_returns + total_rentals) // (2 * total_rentals) * 0.1)::DECIMAL(4, 1) AS late_return_pct,
       ((20 * days + timed) // (2 * timed) * 0.1)::DECIMAL(12, 1) AS avg_days_overdue
FROM returned JOIN dim_film USING (film_id)
WHERE late_returns > 0
ORDER BY late_return_pct DESC, film_id
LIMIT 10
