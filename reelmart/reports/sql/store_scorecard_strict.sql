-- uses: fact_rental_strict, fact_payment_strict, dim_store_strict
WITH figures AS (
    SELECT store_key, count(*) AS rented, count(DISTINCT customer_key) AS renters,
           count(*) FILTER (days_overdue > 0) AS late
    FROM fact_rental_strict
    GROUP BY ALL
), takings AS (
    SELECT store_key, store_id, city, country, manager_full_name,
           (100 * coalesce(sum(payment_amount), 0))::BIGINT AS cents
    FROM dim_store_strict LEFT JOIN fact_payment_strict USING (store_key)
    GROUP BY ALL
)
SELECT store_id, city, country, manager_full_name,
       rented AS total_rentals,
       (cents * 0.01)::DECIMAL(22, 2) AS total_revenue,
       renters AS unique_customers,
       (sign(cents) * ((2 * abs(cents) + rented) // (2 * rented)) * 0.01)::DECIMAL(22, 2) AS avg_revenue_per_rental,
       late AS total_late_returns,
       ((20000 * late + rented) // (2 * rented) * 0.01)::DECIMAL(5, 2) AS late_return_pct
FROM figures JOIN takings USING (store_key)
ORDER BY cents DESC, store_id
