-- uses: current_payments
FROM (SELECT payment_id, customer_id, amount, payment_date FROM current_payments WHERE amount <= 0)
SELECT 'DQ-03' AS rule_id, 'Payment amount is zero or negative' AS issue, *
