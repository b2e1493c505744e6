-- uses: loaded_rentals, loaded_payments
SELECT rental_id,
       rental_rate,
       count(payment_id) AS total_payments,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS amount_paid,
       (amount_paid - rental_rate)::DECIMAL(22, 2) AS balance,
       CASE WHEN total_payments = 0 THEN 'unpaid' WHEN balance < 0 THEN 'short' ELSE 'covered' END AS status
FROM loaded_rentals LEFT JOIN loaded_payments USING (rental_id)
GROUP BY rental_id, rental_rate
