-- uses: current_rentals
SELECT r.*,
       film_id,
       store_id,
       rental_duration,
       rental_rate,
       replacement_cost,
       floor((epoch_us(return_date) - epoch_us(rental_date)) / 86400000000)::INT AS days_kept,
       CASE WHEN days_kept IS NOT NULL THEN greatest(days_kept - rental_duration, 0) END AS days_overdue,
       coalesce(days_overdue > 0, false) AS is_late
FROM current_rentals r
JOIN inventory USING (inventory_id)
JOIN films USING (film_id)
SEMI JOIN stores USING (store_id)
SEMI JOIN staff USING (staff_id)
SEMI JOIN rental_customers USING (customer_id)
