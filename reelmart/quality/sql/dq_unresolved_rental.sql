-- uses: current_rentals
WITH unresolved AS (
    SELECT rental_id, inventory_id, film_id, store_id, inventory.inventory_id IS NULL AS lacks_copy
    FROM current_rentals
    LEFT JOIN inventory USING (inventory_id)
    ANTI JOIN (FROM inventory JOIN films USING (film_id) JOIN stores USING (store_id)) sound USING (inventory_id)
)
SELECT rules.*, unresolved.* EXCLUDE (lacks_copy)
FROM unresolved
JOIN (
    VALUES ('DQ-04', 'Rental references non-existent inventory_id'),
           ('DQ-06', 'Rental cannot resolve to a film or store via inventory')
) rules(rule_id, issue) ON lacks_copy OR rule_id = 'DQ-06'
