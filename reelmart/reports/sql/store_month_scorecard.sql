-- uses: loaded_rentals, loaded_payments
WITH happenings AS (
    SELECT store_id, rental_date AS moment, is_late FROM loaded_rentals
    UNION ALL BY NAME
    SELECT store_id, payment_date AS moment, amount FROM loaded_payments SEMI JOIN stores USING (store_id)
), months AS (
    SELECT store_id,
           strftime(moment, '%Y%m')::INT AS month_key,
           count(is_late) AS total_rentals,
           count(*) FILTER (is_late) AS late_returns,
           count(amount) AS total_payments,
           coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_revenue
    FROM happenings
    WHERE moment IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       (
           ((abs(200 * total_revenue)::BIGINT + total_rentals) // nullif(2 * total_rentals, 0))
           * sign(total_revenue) * 0.01
       )::DECIMAL(22, 2) AS avg_revenue_per_rental
FROM months
