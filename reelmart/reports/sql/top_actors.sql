-- uses: loaded_rentals, dim_actor
SELECT actor_id, full_name AS actor_name, count(DISTINCT film_id) AS films_count,
       count(DISTINCT rental_id) AS total_rentals
FROM loaded_rentals JOIN film_actors USING (film_id) JOIN dim_actor USING (actor_id)
GROUP BY ALL
ORDER BY total_rentals DESC, actor_id
LIMIT 10
