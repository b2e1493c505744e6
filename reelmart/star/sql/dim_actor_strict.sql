SELECT row_number() OVER (ORDER BY actor_id) AS actor_key,
       actor_id,
       upper(given[1]) || lower(given[2:]) || ' ' || upper(surname[1]) || lower(surname[2:]) AS full_name
FROM (SELECT actor_id, trim(first_name, ' ') AS given, trim(last_name, ' ') AS surname FROM actors)
