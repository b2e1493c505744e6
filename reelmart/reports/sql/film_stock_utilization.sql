-- uses: loaded_rentals
WITH sound AS (
    SELECT inventory_id, rental_date::DATE AS went, return_date::DATE AS came
    FROM loaded_rentals
    WHERE rental_date IS NOT NULL AND (return_date IS NULL OR return_date >= rental_date)
), period AS (
    SELECT min(went) AS first_day, max(coalesce(came, went)) AS last_day FROM sound
), days_out AS (
    SELECT inventory_id, count(DISTINCT day) AS days
    FROM (SELECT inventory_id, unnest(generate_series(went, coalesce(came, last_day), INTERVAL 1 DAY)) AS day
          FROM sound, period)
    GROUP BY ALL
), stocked AS (
    SELECT film_id, store_id, count(*) AS copies, count(*) - count(days) AS idle_copies,
           coalesce(sum(loans), 0)::BIGINT AS total_rentals, coalesce(sum(days), 0)::BIGINT AS days_on_loan,
           count(*) * (SELECT last_day - first_day + 1 FROM period) AS available
    FROM inventory
    SEMI JOIN films USING (film_id)
    SEMI JOIN stores USING (store_id)
    LEFT JOIN days_out USING (inventory_id)
    LEFT JOIN (SELECT inventory_id, count(*) AS loans FROM sound GROUP BY ALL) USING (inventory_id)
    GROUP BY film_id, store_id
)
SELECT * EXCLUDE (available),
       ((20000 * days_on_loan + available) // (2 * available) * 0.01)::DECIMAL(5, 2) AS utilization_pct
FROM stocked
