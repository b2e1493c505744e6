SELECT row_number() OVER (ORDER BY lookup_id) AS category_key, lookup_id AS category_id, name AS category_name
FROM lookups
WHERE kind = 'category'
