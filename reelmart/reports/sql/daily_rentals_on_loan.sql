-- uses: loaded_rentals
WITH loans AS (
    SELECT store_id, rental_date::DATE AS went_out, return_date::DATE AS came_back, replacement_cost,
           min(went_out) OVER () AS first_day, max(coalesce(came_back, went_out)) OVER () AS last_day
    FROM loaded_rentals
    WHERE coalesce(return_date, rental_date) >= rental_date
), store_days AS (
    SELECT store_id, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS full_date
    FROM (SELECT DISTINCT store_id, first_day, last_day FROM loans)
), loan_days AS (
    SELECT *, unnest(generate_series(went_out, coalesce(came_back, last_day), INTERVAL 1 DAY))::DATE AS full_date
    FROM loans
)
SELECT store_id,
       full_date,
       count(*) FILTER (went_out = full_date) AS rented,
       count(*) FILTER (came_back = full_date) AS returned,
       count(went_out) FILTER (came_back IS DISTINCT FROM full_date) AS on_loan,
       coalesce(sum(replacement_cost) FILTER (came_back IS DISTINCT FROM full_date), 0)::DECIMAL(22, 2) AS value_on_loan
FROM store_days LEFT JOIN loan_days USING (store_id, full_date)
GROUP BY store_id, full_date
