-- uses: dim_film_strict, dim_category_strict
SELECT DISTINCT film_key, category_key
FROM film_categories JOIN dim_film_strict USING (film_id) JOIN dim_category_strict USING (category_id)
