-- uses: loaded_rentals
SELECT year(rental_date)::INT AS year, month(rental_date)::INT AS month_number, monthname(rental_date) AS month_name,
       count(*) AS total_rentals
FROM loaded_rentals
WHERE rental_date IS NOT NULL
GROUP BY ALL
ORDER BY ALL
