-- uses: current_payments, current_rentals
SELECT p.*, inventory.film_id, coalesce(inventory.store_id, staff.store_id) AS store_id
FROM current_payments p
LEFT JOIN current_rentals USING (rental_id)
LEFT JOIN inventory USING (inventory_id)
LEFT JOIN staff ON staff.staff_id = p.staff_id
WHERE p.customer_id IN (SELECT customer_id FROM rental_customers)
