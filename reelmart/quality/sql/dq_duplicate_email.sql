-- uses: current_customers
WITH holders AS (
    SELECT min(email) AS email, count(email) AS occurrences
    FROM current_customers
    WHERE active = 1
    GROUP BY lower(strip_accents(email))
)
SELECT 'DQ-07' AS rule_id, 'Duplicate email found among active customers' AS issue, * FROM holders WHERE occurrences > 1
