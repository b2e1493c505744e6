WITH texts(raw) AS (
    SELECT unnest([first_name, last_name]) FROM rental_customers
    UNION SELECT unnest([first_name, last_name]) FROM staff
    UNION SELECT unnest([first_name, last_name]) FROM actors
    UNION SELECT title FROM films
), runs AS (
    SELECT raw,
           regexp_extract_all(
               regexp_replace(raw, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g'), '\pL+|\PL+'
           ) AS parts
    FROM texts
    WHERE raw IS NOT NULL
)
SELECT raw, coalesce(array_to_string([upper(part[1]) || lower(part[2:]) FOR part IN parts], ''), '') AS cased
FROM runs
