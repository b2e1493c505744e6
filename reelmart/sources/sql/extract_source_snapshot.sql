WITH shapes(table_name, row_count, column_count) AS (
    SELECT 'rental', count(DISTINCT rental_id), 7 FROM rentals
    UNION ALL SELECT 'payment', count(DISTINCT payment_id), 7 FROM payments
    UNION ALL SELECT 'customer', count(DISTINCT customer_id), 8 FROM rental_customers
    UNION ALL SELECT 'address', count(*), 7 FROM addresses
    UNION ALL SELECT 'film', count(*), 12 FROM films
    UNION ALL SELECT 'inventory', count(*), 3 FROM inventory
    UNION ALL SELECT 'actor', count(*), 3 FROM actors
    UNION ALL SELECT 'film_actor', count(DISTINCT (film_id, actor_id)), 2 FROM film_actors
    UNION ALL SELECT 'film_category', count(DISTINCT (film_id, category_id)), 2 FROM film_categories
    UNION ALL SELECT 'store', count(*), 3 FROM stores
    UNION ALL SELECT 'staff', count(*), 6 FROM staff
    UNION ALL SELECT 'city', count(*), 3 FROM lookups WHERE kind = 'city'
    UNION ALL SELECT 'country', count(*), 2 FROM lookups WHERE kind = 'country'
    UNION ALL SELECT 'language', count(*), 2 FROM lookups WHERE kind = 'language'
    UNION ALL SELECT 'category', count(*), 2 FROM lookups WHERE kind = 'category'
)
SELECT * FROM shapes
UNION ALL SELECT 'TOTAL', sum(row_count)::BIGINT, NULL FROM shapes
