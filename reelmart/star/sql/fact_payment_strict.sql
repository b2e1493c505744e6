-- uses: current_payments, fact_rental_strict, dim_customer_strict, dim_store_strict, dim_staff_strict
SELECT payment_id,
       strftime(payment_date, '%Y%m%d')::INT AS date_key,
       customer_key,
       staff_key,
       store_key,
       film_key,
       rental_id,
       amount AS payment_amount,
       1 AS payment_count
FROM current_payments
JOIN dim_customer_strict USING (customer_id)
JOIN dim_staff_strict USING (staff_id)
JOIN dim_store_strict USING (store_id)
LEFT JOIN (SELECT rental_id, film_key FROM fact_rental_strict) USING (rental_id)
