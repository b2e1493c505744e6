-- uses: dim_film_strict, dim_actor_strict
SELECT DISTINCT film_key, actor_key
FROM film_actors JOIN dim_film_strict USING (film_id) JOIN dim_actor_strict USING (actor_id)
