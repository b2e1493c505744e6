-- uses: dim_date_calendar, bridge_film_category_strict, bridge_film_actor_strict
-- uses: fact_rental_strict, fact_payment_strict, extract_source_snapshot
WITH built(table_name, load_order, row_count) AS (
    SELECT 'dim_date', 1, count(*) FROM dim_date_calendar
    UNION ALL SELECT 'dim_customer', 2, count(*) FROM dim_customer_strict
    UNION ALL SELECT 'dim_film', 3, count(*) FROM dim_film_strict
    UNION ALL SELECT 'dim_category', 4, count(*) FROM dim_category_strict
    UNION ALL SELECT 'dim_actor', 5, count(*) FROM dim_actor_strict
    UNION ALL SELECT 'bridge_film_category', 6, count(*) FROM bridge_film_category_strict
    UNION ALL SELECT 'bridge_film_actor', 7, count(*) FROM bridge_film_actor_strict
    UNION ALL SELECT 'dim_store', 8, count(*) FROM dim_store_strict
    UNION ALL SELECT 'dim_staff', 9, count(*) FROM dim_staff_strict
    UNION ALL SELECT 'fact_rental', 10, count(*) FROM fact_rental_strict
    UNION ALL SELECT 'fact_payment', 11, count(*) FROM fact_payment_strict
)
SELECT built.*, offered.row_count AS source_count, offered.row_count - built.row_count AS dropped_rows
FROM built
LEFT JOIN extract_source_snapshot offered ON offered.table_name = regexp_replace(built.table_name, '^[a-z]+_', '')
ORDER BY load_order
