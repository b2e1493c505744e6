-- uses: loaded_payments, dim_customer, dim_film, dim_store, dim_staff
SELECT payment_id,
       strftime(payment_date, '%Y%m%d')::INT AS date_key,
       customer_key,
       staff_key,
       store_key,
       film_key,
       rental_id,
       amount AS payment_amount,
       1 AS payment_count
FROM loaded_payments
JOIN dim_customer USING (customer_id)
LEFT JOIN dim_film USING (film_id)
LEFT JOIN dim_store USING (store_id)
LEFT JOIN dim_staff USING (staff_id)
