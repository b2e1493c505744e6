-- uses: source_column_counts, keyed_source_rows
WITH cells AS (
    SELECT table_name,
           max(null_count + non_null_count) AS row_count,
           sum(null_count)::BIGINT AS null_cells,
           greatest(sum(null_count + non_null_count), 1) AS all_cells,
           string_agg(format('{} ({:,})', column_name, null_count), ', ' ORDER BY null_count DESC, column_position)
               FILTER (null_count > 0) AS listed
    FROM source_column_counts
    GROUP BY table_name
), repeats AS (
    SELECT table_name, count(*) - count(DISTINCT content) AS surplus FROM keyed_source_rows GROUP BY table_name
)
SELECT table_name,
       row_count,
       coalesce(surplus, 0) AS duplicate_rows,
       null_cells,
       ((20000 * null_cells + all_cells) // (2 * all_cells) * 0.01)::DECIMAL(5, 2) AS null_pct,
       coalesce(listed, '—') AS columns_with_nulls
FROM cells LEFT JOIN repeats USING (table_name)
