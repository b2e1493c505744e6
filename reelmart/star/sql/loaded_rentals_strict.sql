-- uses: loaded_rentals, fact_rental_strict
SELECT r.* REPLACE (
    f.actual_duration_days AS days_kept, f.days_overdue AS days_overdue, (f.is_late_return = 1) IS TRUE AS is_late
)
FROM loaded_rentals r JOIN fact_rental_strict f USING (rental_id)
