rentals AS (SELECT * FROM main.rentals WHERE last_update < TIMESTAMP '2024-07-01'),
payments AS (SELECT * FROM main.payments WHERE last_update < TIMESTAMP '2024-07-01'),
rental_customers AS (SELECT * FROM main.rental_customers WHERE last_update < TIMESTAMP '2024-07-01')
