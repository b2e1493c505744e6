SELECT row_number() OVER (ORDER BY film_id) AS film_key,
       film_id,
       trim(title, ' ') AS title,
       description,
       release_year,
       trim(spoken.name, ' ') AS language,
       trim(original.name, ' ') AS original_language,
       rental_rate,
       rental_duration AS rental_duration_days,
       length AS length_minutes,
       replacement_cost,
       rating,
       special_features
FROM films
JOIN lookups spoken ON spoken.kind = 'language' AND spoken.lookup_id = language_id
LEFT JOIN lookups original ON original.kind = 'language' AND original.lookup_id = original_language_id
