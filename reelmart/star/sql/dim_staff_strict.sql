SELECT row_number() OVER (ORDER BY staff_id) AS staff_key,
       staff_id,
       trim(first_name, ' ') || ' ' || trim(last_name, ' ') AS full_name,
       coalesce(trim(email, ' '), 'N/A') AS email,
       if(active = 1, 'Active', 'Inactive') AS active_status,
       store_id
FROM staff
