-- uses: dim_date_observed, bridge_film_category, bridge_film_actor, fact_rental, fact_payment
WITH rentals_by_id AS (
    SELECT f.* REPLACE (
        customer_id AS customer_key, film_id AS film_key, s.store_id AS store_key, staff_id AS staff_key
    )
    FROM fact_rental f
    JOIN dim_customer USING (customer_key) JOIN dim_film USING (film_key)
    JOIN dim_store s USING (store_key) JOIN dim_staff USING (staff_key)
), payments_by_id AS (
    SELECT f.* REPLACE (
        customer_id AS customer_key, film_id AS film_key, s.store_id AS store_key, staff_id AS staff_key
    )
    FROM fact_payment f
    JOIN dim_customer USING (customer_key) LEFT JOIN dim_film USING (film_key)
    LEFT JOIN dim_store s USING (store_key) LEFT JOIN dim_staff USING (staff_key)
)
SELECT 'dim_date' AS table_name, date_key::BIGINT AS row_id, 0::BIGINT AS member_id, to_json(t) AS content
FROM dim_date_observed t
UNION ALL SELECT 'dim_customer', customer_id, 0, to_json(t) FROM (SELECT * EXCLUDE (customer_key) FROM dim_customer) t
UNION ALL SELECT 'dim_film', film_id, 0, to_json(t) FROM (SELECT * EXCLUDE (film_key) FROM dim_film) t
UNION ALL SELECT 'dim_category', category_id, 0, to_json(t) FROM (SELECT * EXCLUDE (category_key) FROM dim_category) t
UNION ALL SELECT 'dim_actor', actor_id, 0, to_json(t) FROM (SELECT * EXCLUDE (actor_key) FROM dim_actor) t
UNION ALL SELECT 'dim_store', store_id, 0, to_json(t) FROM (SELECT * EXCLUDE (store_key) FROM dim_store) t
UNION ALL SELECT 'dim_staff', staff_id, 0, to_json(t) FROM (SELECT * EXCLUDE (staff_key) FROM dim_staff) t
UNION ALL SELECT 'bridge_film_category', film_id, category_id, '{}'::JSON
FROM bridge_film_category JOIN dim_film USING (film_key) JOIN dim_category USING (category_key)
UNION ALL SELECT 'bridge_film_actor', film_id, actor_id, '{}'::JSON
FROM bridge_film_actor JOIN dim_film USING (film_key) JOIN dim_actor USING (actor_key)
UNION ALL SELECT 'fact_rental', rental_id, 0, to_json(t) FROM rentals_by_id t
UNION ALL SELECT 'fact_payment', payment_id, 0, to_json(t) FROM payments_by_id t
