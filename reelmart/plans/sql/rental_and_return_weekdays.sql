-- uses: loaded_rentals
SELECT dayname(rental_date) AS rental_day,
       coalesce(dayname(return_date), 'Not Yet Returned') AS return_day,
       count(*) AS total_rentals,
       count(*) FILTER (is_late) AS late_returns
FROM loaded_rentals
WHERE rental_date IS NOT NULL
GROUP BY ALL
