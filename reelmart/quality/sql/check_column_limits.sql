-- uses: dim_date_calendar, dim_customer_strict, dim_film_strict, dim_category_strict, dim_actor_strict
-- uses: dim_store_strict, dim_staff_strict, fact_rental_strict, fact_payment_strict
WITH limits(tables, column_name, required, longest, below) AS (
    VALUES (['dim_date'], 'day_name', false, 10, NULL),
           (['dim_customer', 'dim_actor', 'dim_staff'], 'full_name', true, 91, NULL),
           (['dim_customer', 'dim_staff'], 'email', true, 50, NULL),
           (['dim_store'], 'manager_full_name', true, 91, NULL),
           (['dim_customer', 'dim_store'], 'address', true, 50, NULL),
           (['dim_customer', 'dim_store'], 'address2', false, 50, NULL),
           (['dim_customer', 'dim_store'], 'district', true, 20, NULL),
           (['dim_customer', 'dim_store'], 'city', true, 50, NULL),
           (['dim_customer', 'dim_store'], 'country', true, 50, NULL),
           (['dim_customer', 'dim_store'], 'postal_code', false, 10, NULL),
           (['dim_customer', 'dim_store'], 'phone', true, 20, NULL),
           (['dim_film'], 'title', true, 128, NULL),
           (['dim_film'], 'language', true, 20, NULL),
           (['dim_film'], 'original_language', false, 20, NULL),
           (['dim_film'], 'rating', false, 10, NULL),
           (['dim_film'], 'special_features', false, 100, NULL),
           (['dim_film'], 'rental_rate', true, NULL, 100),
           (['dim_film'], 'replacement_cost', true, NULL, 1000),
           (['dim_category'], 'category_name', true, 25, NULL),
           (['dim_staff'], 'store_id', true, NULL, NULL),
           (['fact_rental'], 'date_key_rental', true, NULL, NULL),
           (['fact_payment'], 'date_key', true, NULL, NULL),
           (['fact_payment'], 'payment_amount', true, NULL, 1000)
), built(table_name, content) AS (
    SELECT 'dim_date', to_json(t) FROM dim_date_calendar t
    UNION ALL SELECT 'dim_customer', to_json(t) FROM dim_customer_strict t
    UNION ALL SELECT 'dim_film', to_json(t) FROM dim_film_strict t
    UNION ALL SELECT 'dim_category', to_json(t) FROM dim_category_strict t
    UNION ALL SELECT 'dim_actor', to_json(t) FROM dim_actor_strict t
    UNION ALL SELECT 'dim_store', to_json(t) FROM dim_store_strict t
    UNION ALL SELECT 'dim_staff', to_json(t) FROM dim_staff_strict t
    UNION ALL SELECT 'fact_rental', to_json(t) FROM fact_rental_strict t
    UNION ALL SELECT 'fact_payment', to_json(t) FROM fact_payment_strict t
), cells AS (
    SELECT *, content ->> column_name AS cell
    FROM (SELECT unnest(tables) AS table_name, * FROM limits) LEFT JOIN built USING (table_name)
)
SELECT table_name,
       column_name,
       count(content) FILTER (required AND cell IS NULL) AS null_violations,
       count(*) FILTER (length(cell) > longest OR abs(try_cast(cell AS DOUBLE)) >= below) AS size_violations
FROM cells
GROUP BY ALL
