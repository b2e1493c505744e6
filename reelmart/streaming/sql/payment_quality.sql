-- uses: dq_orphan_payment
SELECT last_update::DATE AS arrival_day,
       count(*) AS rows_seen,
       count(*) FILTER (amount <= 0) AS nonpositive_rows,
       count(rule_id) AS orphan_rows,
       count(*) FILTER (amount > 0 AND rule_id IS NULL) AS clean_rows
FROM payments LEFT JOIN dq_orphan_payment USING (payment_id)
GROUP BY ALL
