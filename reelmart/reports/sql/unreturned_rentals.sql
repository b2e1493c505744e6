-- uses: loaded_rentals, dim_film, dim_customer
SELECT rental_id, title, dim_film.replacement_cost, full_name AS customer_name, email, phone, city,
       rental_date::DATE AS rental_date, (DATE '2025-01-04' - rental_date::DATE)::INT AS days_since_rental
FROM loaded_rentals JOIN dim_film USING (film_id) JOIN dim_customer USING (customer_id)
WHERE return_date IS NULL AND rental_date IS NOT NULL
ORDER BY dim_film.replacement_cost DESC, rental_id
