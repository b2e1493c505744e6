-- uses: loaded_rentals
SELECT coalesce(sum(replacement_cost), 0)::DECIMAL(22, 2) AS total_replacement_value, count(*) AS unreturned_count
FROM loaded_rentals
WHERE return_date IS NULL
