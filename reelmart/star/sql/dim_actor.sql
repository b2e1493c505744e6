-- uses: title_cased
SELECT row_number() OVER (ORDER BY actor_id) AS actor_key, actor_id, given.cased || ' ' || surname.cased AS full_name
FROM actors
LEFT JOIN title_cased given ON given.raw = first_name
LEFT JOIN title_cased surname ON surname.raw = last_name
