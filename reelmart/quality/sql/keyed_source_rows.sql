SELECT 'rentals' AS table_name, [rental_id] AS row_key, to_json(t)::TEXT AS content FROM rentals t
UNION ALL SELECT 'payments', [payment_id], to_json(t)::TEXT FROM payments t
UNION ALL SELECT 'rental_customers', [customer_id], to_json(t)::TEXT FROM rental_customers t
UNION ALL SELECT 'addresses', [address_id], to_json(t)::TEXT FROM addresses t
UNION ALL SELECT 'films', [film_id], to_json(t)::TEXT FROM films t
UNION ALL SELECT 'inventory', [inventory_id], to_json(t)::TEXT FROM inventory t
UNION ALL SELECT 'actors', [actor_id], to_json(t)::TEXT FROM actors t
UNION ALL SELECT 'film_actors', [film_id, actor_id], to_json(t)::TEXT FROM film_actors t
UNION ALL SELECT 'film_categories', [film_id, category_id], to_json(t)::TEXT FROM film_categories t
UNION ALL SELECT 'stores', [store_id], to_json(t)::TEXT FROM stores t
UNION ALL SELECT 'staff', [staff_id], to_json(t)::TEXT FROM staff t
UNION ALL SELECT 'lookups', [lookup_id], to_json(t)::TEXT FROM lookups t
