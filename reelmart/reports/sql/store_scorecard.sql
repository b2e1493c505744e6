-- uses: loaded_rentals, loaded_payments, dim_store
WITH figures AS (
    SELECT store_id, city, country, manager_full_name,
           nullif(count(rental_id), 0) AS rented, count(DISTINCT customer_id) AS renters,
           count(*) FILTER (is_late) AS late
    FROM dim_store LEFT JOIN loaded_rentals USING (store_id)
    GROUP BY ALL
), takings AS (
    SELECT store_id, (100 * coalesce(sum(amount), 0))::BIGINT AS cents
    FROM stores LEFT JOIN loaded_payments USING (store_id)
    GROUP BY ALL
)
SELECT store_id, city, country, manager_full_name,
       coalesce(rented, 0) AS total_rentals,
       (cents * 0.01)::DECIMAL(22, 2) AS total_revenue,
       renters AS unique_customers,
       (sign(cents) * ((2 * abs(cents) + rented) // (2 * rented)) * 0.01)::DECIMAL(22, 2) AS avg_revenue_per_rental,
       late AS total_late_returns,
       ((20000 * late + rented) // (2 * rented) * 0.01)::DECIMAL(5, 2) AS late_return_pct
FROM figures JOIN takings USING (store_id)
ORDER BY cents DESC, store_id
