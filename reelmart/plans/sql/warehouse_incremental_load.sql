-- uses: earlier__default_row_counts, corrected__default_row_counts
SELECT table_name, earlier.row_count AS rows_before, rebuilt.row_count AS rows_after
FROM earlier__default_row_counts earlier JOIN corrected__default_row_counts rebuilt USING (table_name)
