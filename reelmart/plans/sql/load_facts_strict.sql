-- uses: current_payments, fact_rental_strict, fact_payment_strict
WITH totals(source, amount, total_records) AS (
    SELECT 'OLTP Total Payment Amount', sum(amount), count(*) FROM current_payments
    UNION ALL SELECT 'DW Total Payment Amount', sum(payment_amount), count(*) FROM fact_payment_strict
)
SELECT source, coalesce(amount, 0)::DECIMAL(22, 2) AS total_amount, total_records FROM totals
UNION ALL SELECT 'fact_rental', NULL, count(*) FROM fact_rental_strict
