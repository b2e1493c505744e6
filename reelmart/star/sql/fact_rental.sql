-- uses: loaded_rentals, dim_customer, dim_film, dim_store, dim_staff
SELECT rental_id,
       strftime(rental_date, '%Y%m%d')::INT AS date_key_rental,
       coalesce(strftime(return_date, '%Y%m%d')::INT, -1) AS date_key_return,
       customer_key,
       film_key,
       store_key,
       staff_key,
       days_kept AS actual_duration_days,
       rental_duration AS expected_duration_days,
       days_overdue,
       is_late::INT AS is_late_return,
       (return_date IS NOT NULL)::INT AS is_returned,
       1 AS rental_count
FROM loaded_rentals
JOIN dim_customer USING (customer_id)
JOIN dim_film USING (film_id)
JOIN dim_store USING (store_id)
JOIN dim_staff USING (staff_id)
