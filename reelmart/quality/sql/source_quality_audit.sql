-- uses: dq_rental_dates, dq_nonpositive_payment, dq_orphan_payment
-- uses: dq_unresolved_rental, dq_duplicate_email, dq_invalid_film
WITH found AS (
    SELECT rule_id FROM dq_rental_dates
    UNION ALL SELECT rule_id FROM dq_nonpositive_payment
    UNION ALL SELECT rule_id FROM dq_orphan_payment
    UNION ALL SELECT rule_id FROM dq_unresolved_rental
    UNION ALL SELECT rule_id FROM dq_duplicate_email
    UNION ALL SELECT rule_id FROM dq_invalid_film
)
SELECT rule_id, count(found.rule_id) AS violations, if(violations = 0, 'PASS', 'FAIL') AS status
FROM (SELECT format('DQ-{:02d}', range) AS rule_id FROM range(1, 11)) LEFT JOIN found USING (rule_id)
GROUP BY rule_id
