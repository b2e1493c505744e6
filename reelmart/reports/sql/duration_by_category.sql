-- uses: filed_rentals
WITH kept AS (
    SELECT category_id, category_name, sum(days_kept) AS days, nullif(count(days_kept), 0) AS timed,
           max(rental_duration) AS allowed_days, count(*) AS total_rentals
    FROM filed_rentals
    WHERE return_date IS NOT NULL
    GROUP BY ALL
)
SELECT category_id,
       category_name,
       (sign(days) * ((200 * abs(days) + timed) // (2 * timed)) * 0.01)::DECIMAL(12, 2) AS avg_actual_days,
       allowed_days,
       total_rentals
FROM kept
ORDER BY avg_actual_days DESC, category_id
