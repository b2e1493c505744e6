SELECT rules.*, film_id, title, rental_rate, rating
FROM films
JOIN (
    VALUES ('DQ-08', 'Film rental_rate is zero or negative'), ('DQ-09', 'Film has invalid rating value')
) rules(rule_id, issue)
ON CASE rule_id
       WHEN 'DQ-08' THEN rental_rate <= 0
       ELSE upper(strip_accents(coalesce(rating, ''))) NOT IN ('G', 'PG', 'PG-13', 'R', 'NC-17')
   END
