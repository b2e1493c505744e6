-- uses: current_payments, fact_payment_strict, dim_film_strict, dim_store_strict
SELECT p.*, film_id, store_id
FROM current_payments p
JOIN fact_payment_strict USING (payment_id)
JOIN dim_store_strict USING (store_key)
LEFT JOIN dim_film_strict USING (film_key)
