-- uses: loaded_rentals, dim_film_strict, dim_customer_strict, dim_store_strict
SELECT rental_id, title, dim_film_strict.replacement_cost, full_name AS customer_name, email, phone, city,
       rental_date::DATE AS rental_date, (DATE '2025-01-04' - rental_date::DATE)::INT AS days_since_rental
FROM loaded_rentals
JOIN dim_film_strict USING (film_id)
JOIN dim_customer_strict USING (customer_id)
SEMI JOIN dim_store_strict USING (store_id)
WHERE return_date IS NULL AND rental_date IS NOT NULL
ORDER BY days_since_rental DESC, rental_id
