-- uses: fact_rental
WITH earlier AS (
    SELECT * FROM rentals
    WHERE last_update < TIMESTAMP '2024-07-01'
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1
), first_load AS (
    SELECT rental_id
    FROM earlier
    JOIN inventory USING (inventory_id)
    SEMI JOIN films USING (film_id)
    SEMI JOIN stores USING (store_id)
    SEMI JOIN staff USING (staff_id)
    SEMI JOIN rental_customers USING (customer_id)
)
SELECT *,
       CASE
           WHEN rental_id NOT IN (SELECT rental_id FROM rentals WHERE last_update >= TIMESTAMP '2024-07-01') THEN 'kept'
           WHEN rental_id IN (SELECT rental_id FROM first_load) THEN 'updated'
           ELSE 'inserted'
       END AS change_type
FROM fact_rental
