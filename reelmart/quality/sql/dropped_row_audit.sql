-- uses: current_rentals, current_payments, loaded_rentals
SELECT 'fact_rental' AS table_name,
       rental_id AS row_id,
       concat_ws(
           ',',
           if(customer_id IN (SELECT customer_id FROM rental_customers), NULL, 'customer'),
           if(film_id IN (SELECT film_id FROM films), NULL, 'film'),
           if(store_id IN (SELECT store_id FROM stores), NULL, 'store'),
           if(staff_id IN (SELECT staff_id FROM staff), NULL, 'staff')
       ) AS reasons,
       NULL::DECIMAL(12, 2) AS amount
FROM current_rentals LEFT JOIN inventory USING (inventory_id) ANTI JOIN loaded_rentals USING (rental_id)
UNION ALL
SELECT 'fact_payment', payment_id, 'customer', amount
FROM current_payments ANTI JOIN rental_customers USING (customer_id)
