WITH counted(table_name, row_count, filled) AS (
    SELECT 'rentals', count(*), (SELECT to_json(t) FROM (SELECT count(COLUMNS(*)) FROM rentals) t) FROM rentals
    UNION ALL
    SELECT 'payments', count(*), (SELECT to_json(t) FROM (SELECT count(COLUMNS(*)) FROM payments) t) FROM payments
    UNION ALL
    SELECT 'rental_customers', count(*), (SELECT to_json(t) FROM (SELECT count(COLUMNS(*)) FROM rental_customers) t)
    FROM rental_customers
    UNION ALL
    SELECT 'addresses', count(*), (SELECT to_json(t) FROM (SELECT count(COLUMNS(*)) FROM addresses) t) FROM addresses
    UNION ALL
    SELECT 'films', count(*), (SELECT to_json(t) FROM (SELECT count(COLUMNS(*)) FROM films) t) FROM films
    UNION ALL
    SELECT 'inventory', count(*), (SELECT to_json(t) FROM (SELECT count(COLUMNS(*)) FROM inventory) t) FROM inventory
    UNION ALL
    SELECT 'actors', count(*), (SELECT to_json(t) FROM (SELECT count(COLUMNS(*)) FROM actors) t) FROM actors
    UNION ALL
    SELECT 'film_actors', count(*), (SELECT to_json(t) FROM (SELECT count(COLUMNS(*)) FROM film_actors) t)
    FROM film_actors
    UNION ALL
    SELECT 'film_categories', count(*), (SELECT to_json(t) FROM (SELECT count(COLUMNS(*)) FROM film_categories) t)
    FROM film_categories
    UNION ALL
    SELECT 'stores', count(*), (SELECT to_json(t) FROM (SELECT count(COLUMNS(*)) FROM stores) t) FROM stores
    UNION ALL
    SELECT 'staff', count(*), (SELECT to_json(t) FROM (SELECT count(COLUMNS(*)) FROM staff) t) FROM staff
    UNION ALL
    SELECT 'lookups', count(*), (SELECT to_json(t) FROM (SELECT count(COLUMNS(*)) FROM lookups) t) FROM lookups
)
SELECT table_name,
       column_name,
       column_position::INT AS column_position,
       (filled ->> column_name)::BIGINT AS non_null_count,
       row_count - non_null_count AS null_count
FROM (
    SELECT *, unnest(json_keys(filled)) AS column_name, generate_subscripts(json_keys(filled), 1) AS column_position
    FROM counted
)
