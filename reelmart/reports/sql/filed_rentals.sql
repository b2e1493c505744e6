-- uses: loaded_rentals, dim_category
SELECT * FROM loaded_rentals JOIN (SELECT DISTINCT * FROM film_categories) USING (film_id)
JOIN dim_category USING (category_id)
