-- uses: dim_actor, fact_rental, fact_payment
SELECT 'dim_customer' AS table_name, customer_key AS row_key FROM dim_customer WHERE full_name || active_status IS NULL
UNION ALL SELECT 'dim_film', film_key FROM dim_film
WHERE least(rental_duration_days, rental_rate, replacement_cost) <= 0
UNION ALL SELECT 'dim_actor', actor_key FROM dim_actor WHERE full_name IS NULL
UNION ALL SELECT 'dim_store', store_key FROM dim_store WHERE manager_full_name IS NULL
UNION ALL SELECT 'dim_staff', staff_key FROM dim_staff WHERE full_name || active_status || store_id IS NULL
UNION ALL SELECT 'fact_rental', rental_id FROM fact_rental WHERE date_key_rental IS NULL
UNION ALL
SELECT 'fact_payment', payment_id
FROM fact_payment
WHERE payment_amount < 0 OR list_count([date_key, staff_key, store_key, film_key, rental_id]) < 5
