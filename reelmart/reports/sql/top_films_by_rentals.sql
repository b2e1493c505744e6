-- uses: loaded_rentals, dim_film
WITH counted AS (SELECT film_id, count(*) AS total_rentals FROM loaded_rentals GROUP BY ALL)
SELECT film_id, title, rating, language, total_rentals
FROM counted JOIN dim_film USING (film_id)
ORDER BY total_rentals DESC, film_id
LIMIT 10
