-- uses: current_rentals
WITH dated AS (
    SELECT rental_id, rental_date, return_date, (return_date::DATE - rental_date::DATE)::INT AS days_difference
    FROM current_rentals
)
SELECT rules.*, dated.*
FROM dated
JOIN (
    VALUES ('DQ-01', 'NULL rental_date found'),
           ('DQ-02', 'return_date is before rental_date'),
           ('DQ-10', 'rental_duration_days is negative')
) rules(rule_id, issue)
ON CASE rule_id
       WHEN 'DQ-01' THEN rental_date IS NULL
       WHEN 'DQ-02' THEN return_date < rental_date
       ELSE days_difference < 0
   END
