-- uses: filed_rentals, dim_film
WITH kept AS (
    SELECT category_name, film_id, sum(days_kept) AS days, nullif(count(days_kept), 0) AS timed,
           count(*) AS total_rentals
    FROM filed_rentals
    WHERE return_date IS NOT NULL
    GROUP BY ALL
)
SELECT category_name,
       film_id,
       title,
       rental_duration_days AS allowed_days,
       (sign(days) * ((200 * abs(days) + timed) // (2 * timed)) * 0.01)::DECIMAL(12, 2) AS avg_actual_days,
       total_rentals
FROM kept JOIN dim_film USING (film_id)
ORDER BY category_name, avg_actual_days DESC, film_id
