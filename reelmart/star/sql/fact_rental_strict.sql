-- uses: loaded_rentals, dim_customer_strict, dim_film_strict, dim_store_strict, dim_staff_strict
WITH timed AS (
    SELECT *,
           (return_date::DATE - rental_date::DATE)::INT AS dates_apart,
           if(return_date IS NULL, NULL, greatest(coalesce(dates_apart - rental_duration, 0), 0)) AS excess
    FROM loaded_rentals
)
SELECT rental_id,
       strftime(rental_date, '%Y%m%d')::INT AS date_key_rental,
       coalesce(strftime(return_date, '%Y%m%d')::INT, -1) AS date_key_return,
       customer_key,
       film_key,
       store_key,
       staff_key,
       dates_apart AS actual_duration_days,
       rental_duration AS expected_duration_days,
       excess AS days_overdue,
       (excess > 0)::INT AS is_late_return,
       (return_date IS NOT NULL)::INT AS is_returned,
       1 AS rental_count
FROM timed
JOIN dim_customer_strict USING (customer_id)
JOIN dim_film_strict USING (film_id)
JOIN dim_store_strict USING (store_id)
JOIN dim_staff_strict USING (staff_id)
