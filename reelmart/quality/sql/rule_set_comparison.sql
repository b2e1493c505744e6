-- uses: fact_rental, fact_rental_strict, fact_payment, fact_payment_strict
SELECT store_id,
       (SELECT count(*) FROM fact_rental WHERE store_key = d.store_key) AS default_rentals,
       (SELECT count(*) FROM fact_rental_strict WHERE store_key = s.store_key) AS strict_rentals,
       (SELECT count(*) FROM fact_rental WHERE store_key = d.store_key AND is_late_return = 1) AS default_late,
       (SELECT count(*) FROM fact_rental_strict WHERE store_key = s.store_key AND is_late_return = 1) AS strict_late,
       (
           SELECT count(*)
           FROM fact_rental by_clock JOIN fact_rental_strict by_calendar USING (rental_id)
           WHERE by_clock.store_key = d.store_key AND by_calendar.is_late_return > by_clock.is_late_return
       ) AS late_only_strict,
       coalesce((SELECT sum(payment_amount) FROM fact_payment WHERE store_key = d.store_key), 0)::DECIMAL(22, 2)
           AS default_revenue,
       coalesce((SELECT sum(payment_amount) FROM fact_payment_strict WHERE store_key = s.store_key), 0)::DECIMAL(22, 2)
           AS strict_revenue
FROM dim_store d LEFT JOIN dim_store_strict s USING (store_id)
