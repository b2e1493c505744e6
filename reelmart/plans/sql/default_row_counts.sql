-- uses: dim_date_observed, bridge_film_category, bridge_film_actor, fact_rental, fact_payment
SELECT 'dim_date' AS table_name, 1 AS load_order, count(*) AS row_count FROM dim_date_observed
UNION ALL SELECT 'dim_customer', 2, count(*) FROM dim_customer
UNION ALL SELECT 'dim_film', 3, count(*) FROM dim_film
UNION ALL SELECT 'dim_category', 4, count(*) FROM dim_category
UNION ALL SELECT 'dim_actor', 5, count(*) FROM dim_actor
UNION ALL SELECT 'bridge_film_category', 6, count(*) FROM bridge_film_category
UNION ALL SELECT 'bridge_film_actor', 7, count(*) FROM bridge_film_actor
UNION ALL SELECT 'dim_store', 8, count(*) FROM dim_store
UNION ALL SELECT 'dim_staff', 9, count(*) FROM dim_staff
UNION ALL SELECT 'fact_rental', 10, count(*) FROM fact_rental
UNION ALL SELECT 'fact_payment', 11, count(*) FROM fact_payment
