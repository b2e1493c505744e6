-- uses: current_customers, placed_addresses, title_cased
SELECT row_number() OVER (ORDER BY customer_id) AS customer_key,
       customer_id,
       given.cased || ' ' || surname.cased AS full_name,
       coalesce(email, 'unknown@unknown.com') AS email,
       CASE active WHEN 1 THEN 'Active' WHEN 0 THEN 'Inactive' END AS active_status,
       coalesce(address, 'Unknown') AS address,
       address2,
       coalesce(district, 'Unknown') AS district,
       coalesce(city, 'Unknown') AS city,
       coalesce(country, 'Unknown') AS country,
       postal_code,
       phone,
       create_date::DATE AS customer_since
FROM current_customers
LEFT JOIN placed_addresses USING (address_id)
LEFT JOIN title_cased given ON given.raw = first_name
LEFT JOIN title_cased surname ON surname.raw = last_name
