-- uses: source_column_counts, keyed_source_rows
WITH per_key AS (
    SELECT table_name, row_key, count(*) AS held_by, count(DISTINCT content) AS variants
    FROM keyed_source_rows
    GROUP BY ALL
)
SELECT table_name,
       count(row_key) AS distinct_keys,
       count(*) FILTER (held_by > 1) AS repeated_keys,
       coalesce(sum(held_by - 1), 0)::BIGINT AS surplus_rows,
       count(*) FILTER (variants > 1) AS conflicting_keys,
       if(repeated_keys = 0, 'PASS', 'FAIL') AS status
FROM (SELECT DISTINCT table_name FROM source_column_counts) LEFT JOIN per_key USING (table_name)
GROUP BY table_name
