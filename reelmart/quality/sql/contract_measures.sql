-- uses: dim_date_observed, dim_customer, dim_film, dim_category, dim_actor, dim_store, dim_staff
-- uses: fact_rental, fact_payment
WITH contracts(table_name, unique_columns, required_columns, free_columns) AS (
    VALUES
    ('dim_date', 'date_key', 'day_name',
     'full_date day_of_week day_of_month month_number month_name quarter year is_weekend'),
    ('dim_customer', 'customer_key customer_id', 'full_name email city country customer_since active_status', NULL),
    ('dim_film', 'film_key film_id', 'title language rating rental_duration_days rental_rate replacement_cost', NULL),
    ('dim_category', 'category_key category_id category_name', NULL, NULL),
    ('dim_actor', 'actor_key actor_id', 'full_name', NULL),
    ('dim_store', 'store_key store_id', 'manager_full_name city country', NULL),
    ('dim_staff', 'staff_key staff_id', 'full_name email store_id active_status', NULL),
    ('fact_rental', 'rental_id',
     'date_key_rental date_key_return customer_key film_key store_key staff_key '
     || 'is_late_return is_returned rental_count',
     'actual_duration_days expected_duration_days days_overdue'),
    ('fact_payment', 'payment_id',
     'date_key customer_key staff_key store_key film_key rental_id payment_amount payment_count', NULL)
), promised AS (
    SELECT table_name, promise, unnest(string_split(names, ' ')) AS column_name
    FROM contracts UNPIVOT (names FOR promise IN (unique_columns, required_columns, free_columns))
), built(table_name, content) AS (
    SELECT 'dim_date', to_json(t) FROM dim_date_observed t
    UNION ALL SELECT 'dim_customer', to_json(t) FROM dim_customer t
    UNION ALL SELECT 'dim_film', to_json(t) FROM dim_film t
    UNION ALL SELECT 'dim_category', to_json(t) FROM dim_category t
    UNION ALL SELECT 'dim_actor', to_json(t) FROM dim_actor t
    UNION ALL SELECT 'dim_store', to_json(t) FROM dim_store t
    UNION ALL SELECT 'dim_staff', to_json(t) FROM dim_staff t
    UNION ALL SELECT 'fact_rental', to_json(t) FROM fact_rental t
    UNION ALL SELECT 'fact_payment', to_json(t) FROM fact_payment t
), cells AS (
    SELECT promised.*,
           content,
           content ->> column_name AS cell,
           try_cast(cell AS DOUBLE) AS number,
           CASE
               WHEN column_name = 'active_status' THEN (cell NOT IN ('Active', 'Inactive')) IS TRUE
               WHEN column_name IN ('rental_duration_days', 'rental_rate', 'replacement_cost')
                   THEN (number <= 0) IS TRUE
               WHEN column_name = 'is_returned' THEN (number NOT IN (0, 1)) IS TRUE
               WHEN column_name IN ('rental_count', 'payment_count') THEN (number <> 1) IS TRUE
               WHEN column_name = 'payment_amount' THEN (number < 0) IS TRUE
           END AS is_invalid
    FROM promised LEFT JOIN built USING (table_name)
)
SELECT table_name,
       column_name,
       count(content) - count(cell) AS null_count,
       count(cell) - count(DISTINCT cell) AS repeats,
       if(promise = 'free_columns', NULL, null_count) AS not_null,
       if(promise = 'unique_columns', repeats, NULL) AS "unique",
       sum(is_invalid::INT)::BIGINT AS "value"
FROM cells
GROUP BY table_name, column_name, promise
