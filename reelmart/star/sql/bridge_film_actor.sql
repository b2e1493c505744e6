-- uses: dim_film, dim_actor
SELECT DISTINCT film_key, actor_key
FROM film_actors JOIN dim_film USING (film_id) JOIN dim_actor USING (actor_id)
