-- uses: fact_rental_strict, dim_film_strict, dim_category_strict, bridge_film_category_strict
WITH kept AS (
    SELECT min(category_name) AS least_name, film_key, sum(actual_duration_days) AS days,
           nullif(count(actual_duration_days), 0) AS timed, count(*) AS total_rentals
    FROM fact_rental_strict
    JOIN bridge_film_category_strict USING (film_key)
    JOIN dim_category_strict USING (category_key)
    WHERE is_returned = 1
    GROUP BY lower(strip_accents(category_name)), film_key
)
SELECT least_name AS category_name,
       film_id,
       title,
       rental_duration_days AS allowed_days,
       (sign(days) * ((200 * abs(days) + timed) // (2 * timed)) * 0.01)::DECIMAL(12, 2) AS avg_actual_days,
       total_rentals
FROM kept JOIN dim_film_strict USING (film_key)
ORDER BY category_name, avg_actual_days DESC, film_id
