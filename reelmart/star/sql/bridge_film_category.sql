-- uses: dim_film, dim_category
SELECT DISTINCT film_key, category_key
FROM film_categories JOIN dim_film USING (film_id) JOIN dim_category USING (category_id)
