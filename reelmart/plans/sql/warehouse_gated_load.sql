-- uses: default_row_counts, contract_violations, invalid_rows
WITH checked AS (
    SELECT table_name, (count(*) FILTER (violations > 0))::INT AS failed_checks,
           max(failed_checks) OVER () = 0 AS published
    FROM contract_violations
    GROUP BY table_name
)
SELECT table_name,
       row_count AS built_rows,
       failed_checks,
       (SELECT count(*) FROM invalid_rows WHERE table_name = checked.table_name) AS bad_rows,
       if(published, row_count, 0) AS stored_rows,
       published
FROM checked JOIN default_row_counts USING (table_name)
