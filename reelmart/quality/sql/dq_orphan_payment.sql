-- uses: current_payments
WITH orphans AS (
    SELECT payment_id, customer_id, staff_id FROM current_payments
    EXCEPT
    SELECT payment_id, customer_id, staff_id
    FROM current_payments JOIN rental_customers USING (customer_id) JOIN staff USING (staff_id)
)
SELECT 'DQ-05' AS rule_id, 'Payment references non-existent customer or staff' AS issue, * FROM orphans
