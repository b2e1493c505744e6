-- uses: dim_date_calendar, dim_customer_strict, dim_film_strict, dim_category_strict, dim_actor_strict
-- uses: dim_store_strict, dim_staff_strict, bridge_film_category_strict, bridge_film_actor_strict
-- uses: fact_rental_strict, fact_payment_strict, check_column_limits
WITH built(table_name, content) AS (
    SELECT 'dim_date', to_json(t) FROM dim_date_calendar t
    UNION ALL SELECT 'dim_customer', to_json(t) FROM dim_customer_strict t
    UNION ALL SELECT 'dim_film', to_json(t) FROM dim_film_strict t
    UNION ALL SELECT 'dim_category', to_json(t) FROM dim_category_strict t
    UNION ALL SELECT 'dim_actor', to_json(t) FROM dim_actor_strict t
    UNION ALL SELECT 'dim_store', to_json(t) FROM dim_store_strict t
    UNION ALL SELECT 'dim_staff', to_json(t) FROM dim_staff_strict t
    UNION ALL SELECT 'bridge_film_category', to_json(t) FROM bridge_film_category_strict t
    UNION ALL SELECT 'bridge_film_actor', to_json(t) FROM bridge_film_actor_strict t
    UNION ALL SELECT 'fact_rental', to_json(t) FROM fact_rental_strict t
    UNION ALL SELECT 'fact_payment', to_json(t) FROM fact_payment_strict t
), unique_keys(table_name, column_name) AS (
    SELECT 'dim_' || subject, subject || unnest(['_key', '_id'])
    FROM unnest(['customer', 'film', 'category', 'actor', 'store', 'staff']) AS subjects(subject)
    UNION ALL
    VALUES ('dim_date', 'date_key'), ('fact_rental', 'rental_id'), ('fact_payment', 'payment_id'),
           ('bridge_film_category', 'film_key,category_key'), ('bridge_film_actor', 'film_key,actor_key')
), foreign_keys(table_name, column_name) AS (
    SELECT 'bridge_film_category', unnest(['film_key', 'category_key'])
    UNION ALL SELECT 'bridge_film_actor', unnest(['film_key', 'actor_key'])
    UNION ALL SELECT 'fact_rental', unnest(['date_key_rental', 'date_key_return'])
    UNION ALL SELECT 'fact_rental', unnest(['customer_key', 'film_key', 'store_key', 'staff_key'])
    UNION ALL SELECT 'fact_payment', unnest(['date_key', 'customer_key', 'staff_key', 'store_key'])
), filled(table_name, column_name) AS (
    SELECT 'dim_customer', unnest(['active_status', 'customer_since'])
    UNION ALL SELECT 'dim_film', 'rental_duration_days'
    UNION ALL SELECT 'dim_staff', 'active_status'
    UNION ALL SELECT 'fact_rental', unnest(['date_key_return', 'customer_key', 'film_key', 'store_key', 'staff_key'])
    UNION ALL SELECT 'fact_rental', unnest(['expected_duration_days', 'is_returned', 'rental_count'])
    UNION ALL SELECT 'fact_payment', unnest(['customer_key', 'staff_key', 'store_key', 'payment_count'])
), key_values AS (
    SELECT table_name, column_name,
           (content ->> split_part(column_name, ',', 1)) || ','
               || (content ->> split_part(column_name, ',', -1)) AS cell,
           content IS NOT NULL AS is_row
    FROM unique_keys LEFT JOIN built USING (table_name)
), members AS (
    SELECT DISTINCT table_name[5:] AS subject, content ->> (subject || '_key') AS member
    FROM built
    WHERE starts_with(table_name, 'dim_')
), pointers AS (
    SELECT table_name, column_name, split_part(column_name, '_', 1) AS target, content ->> column_name AS cell
    FROM foreign_keys LEFT JOIN built USING (table_name)
), limits AS (
    FROM check_column_limits
    UNION ALL
    SELECT table_name, column_name, count(content) - count(content ->> column_name), 0
    FROM filled LEFT JOIN built USING (table_name)
    GROUP BY table_name, column_name
)
SELECT table_name, column_name, 'unique_key' AS check_name,
       count(*) FILTER (is_row) - count(DISTINCT cell) AS violations
FROM key_values
GROUP BY table_name, column_name
UNION ALL
SELECT table_name, column_name, 'foreign_key', count(cell) - count(member)
FROM pointers LEFT JOIN members ON subject = target AND member = cell
GROUP BY table_name, column_name
UNION ALL SELECT table_name, column_name, 'not_null', null_violations FROM limits
UNION ALL SELECT table_name, column_name, 'size', size_violations FROM limits
