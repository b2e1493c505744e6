-- uses: default_row_counts, contract_violations, reconciliation_summary
WITH facts(table_name, source_count, amount_gap) AS (
    SELECT 'fact_rental', count(DISTINCT rental_id), NULL FROM rentals
    UNION ALL
    SELECT 'fact_payment', (SELECT count(DISTINCT payment_id) FROM payments), difference
    FROM reconciliation_summary
    WHERE check_name = 'Payment Amount Match'
)
SELECT counted.*,
       coalesce((SELECT sum(violations) FROM contract_violations WHERE table_name = counted.table_name), 0)::BIGINT
           AS violations,
       source_count,
       amount_gap,
       CASE WHEN row_count <> source_count OR amount_gap <> 0 THEN 'FAIL' WHEN row_count = source_count THEN 'PASS' END
           AS status
FROM default_row_counts counted LEFT JOIN facts USING (table_name)
ORDER BY load_order
