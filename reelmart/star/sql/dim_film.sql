-- uses: title_cased
SELECT row_number() OVER (ORDER BY film_id) AS film_key,
       film_id,
       cased AS title,
       coalesce(description, '') AS description,
       release_year,
       coalesce(spoken.name, 'Unknown') AS language,
       original.name AS original_language,
       rental_rate,
       rental_duration AS rental_duration_days,
       length AS length_minutes,
       replacement_cost,
       coalesce(rating, 'Unrated') AS rating,
       coalesce(special_features, '') AS special_features
FROM films
JOIN title_cased ON raw = films.title
LEFT JOIN lookups spoken ON spoken.kind = 'language' AND spoken.lookup_id = language_id
LEFT JOIN lookups original ON original.kind = 'language' AND original.lookup_id = original_language_id
