-- uses: contract_violations
SELECT * FROM contract_violations WHERE table_name LIKE 'dim%'
