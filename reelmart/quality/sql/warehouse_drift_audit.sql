-- uses: earlier__star_in_natural_ids, corrected__star_in_natural_ids
WITH paired AS (
    SELECT table_name, row_id, member_id, kept.content AS was, fresh.content AS now
    FROM earlier__star_in_natural_ids kept
    FULL JOIN corrected__star_in_natural_ids fresh USING (table_name, row_id, member_id)
    WHERE kept.content::VARCHAR IS DISTINCT FROM fresh.content::VARCHAR
), differing AS (
    SELECT table_name, row_id, member_id, string_agg(name, ',' ORDER BY name) AS changed_columns
    FROM (SELECT *, unnest(json_keys(was)) AS name FROM paired WHERE now IS NOT NULL)
    WHERE (was ->> name) IS DISTINCT FROM (now ->> name)
    GROUP BY ALL
)
SELECT table_name,
       row_id,
       member_id,
       CASE WHEN was IS NULL THEN 'missing' WHEN now IS NULL THEN 'obsolete' ELSE 'changed' END AS difference,
       changed_columns
FROM paired LEFT JOIN differing USING (table_name, row_id, member_id)
