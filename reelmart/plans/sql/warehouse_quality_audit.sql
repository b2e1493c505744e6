-- uses: current_rentals, current_payments, fact_rental_strict, fact_payment_strict
WITH keyed AS (
    FROM fact_rental_strict
    LEFT JOIN (SELECT customer_key, customer_id FROM dim_customer_strict) USING (customer_key)
    LEFT JOIN (SELECT film_key, film_id FROM dim_film_strict) USING (film_key)
    LEFT JOIN (SELECT store_key, store_id FROM dim_store_strict) USING (store_key)
    LEFT JOIN (SELECT staff_key, staff_id FROM dim_staff_strict) USING (staff_key)
), findings(rule_id, rows_checked, found) AS (
    SELECT 'DQ-11', count(*), (SELECT count(*) FROM current_rentals) - count(*) FROM keyed
    UNION ALL
    SELECT 'DQ-12', count(*), (SELECT coalesce(sum(amount), 0) FROM current_payments) - coalesce(sum(payment_amount), 0)
    FROM fact_payment_strict
    UNION ALL SELECT 'DQ-13a', count(*), count(*) - count(customer_id) FROM keyed
    UNION ALL SELECT 'DQ-13b', count(*), count(*) - count(film_id) FROM keyed
    UNION ALL SELECT 'DQ-13c', count(*), count(*) - count(store_id) FROM keyed
    UNION ALL SELECT 'DQ-13d', count(*), count(*) - count(staff_id) FROM keyed
    UNION ALL SELECT 'DQ-14a', count(*), count(*) FILTER (active_status !~ '(?i)(in)?active') FROM dim_customer_strict
    UNION ALL SELECT 'DQ-14b', count(*), count(*) FILTER (active_status !~ '(?i)(in)?active') FROM dim_staff_strict
    UNION ALL SELECT 'DQ-15', count(*), count(*) FILTER (days_overdue < 0) FROM keyed
)
SELECT rule_id, rows_checked, found::DECIMAL(22, 2) AS finding, if(found = 0, 'PASS', 'FAIL') AS status
FROM findings
ORDER BY rule_id
