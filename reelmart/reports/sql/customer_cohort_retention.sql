-- uses: loaded_rentals, current_customers
WITH members AS (
    SELECT customer_id, date_trunc('month', create_date) AS joined FROM current_customers
), activity AS (
    SELECT joined, date_trunc('month', rental_date) AS traded, count(DISTINCT customer_id) AS renters, count(*) AS loans
    FROM loaded_rentals JOIN members USING (customer_id)
    WHERE rental_date IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT *
    FROM (SELECT joined, count(*) AS cohort_size FROM members GROUP BY ALL)
    JOIN (SELECT unnest(generate_series(min(traded), max(traded), INTERVAL 1 MONTH)) AS traded FROM activity)
      ON traded >= joined
)
SELECT strftime(joined, '%Y%m')::INT AS cohort_month,
       strftime(traded, '%Y%m')::INT AS activity_month,
       date_diff('month', joined, traded)::INT AS months_since_signup,
       cohort_size,
       coalesce(renters, 0) AS renting_customers,
       coalesce(loans, 0) AS total_rentals,
       ((20000 * renting_customers + cohort_size) // (2 * cohort_size) * 0.01)::DECIMAL(5, 2) AS retention_pct
FROM grid LEFT JOIN activity USING (joined, traded)
