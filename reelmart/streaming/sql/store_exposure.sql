-- uses: loaded_rentals
SELECT store_id, count(*) AS unreturned_count, sum(replacement_cost)::DECIMAL(22, 2) AS total_replacement_value
FROM loaded_rentals
WHERE return_date IS NULL
GROUP BY ALL
