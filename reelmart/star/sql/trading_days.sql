-- uses: current_rentals
SELECT moment::DATE AS full_date
FROM (SELECT unnest([rental_date, return_date]) FROM current_rentals UNION SELECT payment_date FROM payments) m(moment)
WHERE moment IS NOT NULL
GROUP BY ALL
