-- uses: filed_rentals
SELECT category_id, category_name, count(*) AS total_rentals, count(DISTINCT customer_id) AS unique_customers
FROM filed_rentals
GROUP BY ALL
ORDER BY total_rentals DESC, category_id
