-- uses: default_row_counts, invalid_rows
WITH invalid AS (
    FROM invalid_rows
    UNION ALL
    SELECT 'dim_category', category_key FROM dim_category
    QUALIFY category_key > min(category_key) OVER (PARTITION BY category_name)
), held(table_name, row_id, parents, parent_keys) AS (
    SELECT 'bridge_film_category', [film_key, category_key], ['dim_film', 'dim_category'], [film_key, category_key]
    FROM bridge_film_category
    UNION ALL
    SELECT 'bridge_film_actor', [film_key, actor_key], ['dim_film', 'dim_actor'], [film_key, actor_key]
    FROM bridge_film_actor
    UNION ALL
    SELECT table_name, [row_key], ['dim_customer', 'dim_film', 'dim_store', 'dim_staff'],
           [customer_key, film_key, store_key, staff_key]
    FROM (
        SELECT 'fact_rental' AS table_name, rental_id AS row_key, * FROM fact_rental
        UNION ALL BY NAME
        SELECT 'fact_payment' AS table_name, payment_id AS row_key, * FROM fact_payment
    )
    ANTI JOIN invalid USING (table_name, row_key)
), dependent AS (
    SELECT DISTINCT links.table_name, row_id
    FROM (SELECT table_name, row_id, unnest(parents) AS parent, unnest(parent_keys) AS parent_key FROM held) links
    JOIN invalid ON invalid.table_name = parent AND row_key = parent_key
), counted AS (
    SELECT *,
           (SELECT count(*) FROM invalid WHERE table_name = built.table_name) AS invalid_rows,
           (SELECT count(*) FROM dependent WHERE table_name = built.table_name) AS dependent_rows
    FROM default_row_counts built
)
SELECT table_name, row_count - invalid_rows - dependent_rows AS loaded_rows, invalid_rows, dependent_rows FROM counted
