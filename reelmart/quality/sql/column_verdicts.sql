-- uses: contract_measures
SELECT table_name,
       column_name,
       null_count > 0 AS has_nulls,
       repeats = 0 AND null_count < 2 AS is_unique,
       ("value" IS NOT NULL)::INT AS value_checks,
       if(not_null > 0 OR "unique" > 0 OR "value" > 0, 'FAIL', 'PASS') AS status
FROM contract_measures
