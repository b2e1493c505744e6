-- uses: title_cased
SELECT row_number() OVER (ORDER BY staff_id) AS staff_key,
       staff_id,
       given.cased || ' ' || surname.cased AS full_name,
       coalesce(email, 'unknown@unknown.com') AS email,
       CASE active WHEN 1 THEN 'Active' WHEN 0 THEN 'Inactive' END AS active_status,
       store_id
FROM staff
LEFT JOIN title_cased given ON given.raw = first_name
LEFT JOIN title_cased surname ON surname.raw = last_name
