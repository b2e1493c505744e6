changed_staff AS (
    SELECT staff_id, first_name, last_name, email, store_id, active FROM member_changes
    WHERE kind = 'staff' AND staff_id IS NOT NULL
    QUALIFY change_id = max(change_id) OVER (PARTITION BY staff_id)
), changed_stores AS (
    SELECT store_id, manager_staff_id, address_id FROM member_changes
    WHERE kind = 'store' AND store_id IS NOT NULL
    QUALIFY change_id = max(change_id) OVER (PARTITION BY store_id)
), staff AS (
    FROM main.staff ANTI JOIN changed_staff USING (staff_id) UNION ALL BY NAME FROM changed_staff
), stores AS (
    FROM main.stores ANTI JOIN changed_stores USING (store_id) UNION ALL BY NAME FROM changed_stores
), films AS (
    FROM main.films ANTI JOIN film_updates USING (film_id) UNION ALL BY NAME FROM film_updates
), inventory AS (
    FROM main.inventory ANTI JOIN inventory_updates USING (inventory_id) UNION ALL BY NAME FROM inventory_updates
), rental_customers AS (
    FROM main.rental_customers ANTI JOIN (FROM member_changes WHERE kind = 'deleted_customer') USING (customer_id)
), rentals AS (
    FROM main.rentals UNION ALL BY NAME FROM delayed_rentals ANTI JOIN main.rentals USING (rental_id, last_update)
)
