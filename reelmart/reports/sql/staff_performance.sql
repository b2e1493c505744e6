-- uses: loaded_rentals, loaded_payments, dim_staff, dim_store
SELECT staff_id,
       full_name AS staff_name,
       (SELECT city FROM dim_store WHERE store_id = s.store_id) AS store_city,
       active_status,
       (SELECT count(*) FROM loaded_rentals WHERE staff_id = s.staff_id) AS total_rentals,
       (SELECT count(*) FROM loaded_payments WHERE staff_id = s.staff_id) AS total_payments,
       coalesce((SELECT sum(amount) FROM loaded_payments WHERE staff_id = s.staff_id), 0)::DECIMAL(22, 2)
           AS total_revenue
FROM dim_staff s
ORDER BY total_rentals DESC, staff_id
