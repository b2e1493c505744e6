SELECT a.*, city.name AS city, country.name AS country
FROM addresses a
LEFT JOIN lookups city ON city.kind = 'city' AND city.lookup_id = a.city_id
LEFT JOIN lookups country ON country.kind = 'country' AND country.lookup_id = city.country_id
