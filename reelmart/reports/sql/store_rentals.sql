-- uses: loaded_rentals, dim_store
SELECT store_id, city, country, manager_full_name, count(*) AS total_rentals
FROM loaded_rentals JOIN dim_store USING (store_id)
GROUP BY ALL
ORDER BY total_rentals DESC, store_id
