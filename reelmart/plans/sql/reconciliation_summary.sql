-- uses: current_rentals, current_payments, loaded_rentals, loaded_payments
WITH sides(check_name, offered, loaded) AS (
    SELECT 'Total Rentals', (SELECT count(*) FROM current_rentals), count(*) FROM loaded_rentals
    UNION ALL SELECT 'Total Payments', (SELECT count(*) FROM current_payments), count(*) FROM loaded_payments
    UNION ALL SELECT 'Payment Amount Match', (SELECT sum(amount) FROM current_payments), sum(amount)
    FROM loaded_payments
)
SELECT check_name,
       coalesce(offered, 0)::DECIMAL(22, 2) AS oltp_value,
       coalesce(loaded, 0)::DECIMAL(22, 2) AS dw_value,
       (oltp_value - dw_value)::DECIMAL(22, 2) AS difference,
       if(difference = 0, '✓ PASS', '✗ FAIL') AS status
FROM sides
