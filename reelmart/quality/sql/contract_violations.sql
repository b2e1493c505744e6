-- uses: contract_measures
SELECT table_name, column_name, check_name, violations
FROM contract_measures UNPIVOT (violations FOR check_name IN (not_null, "unique", "value"))
