SELECT * FROM rental_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_update DESC) = 1
