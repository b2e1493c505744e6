-- uses: current_customers, complete_addresses
SELECT row_number() OVER (ORDER BY customer_id) AS customer_key,
       customer_id,
       trim(first_name, ' ') || ' ' || trim(last_name, ' ') AS full_name,
       coalesce(trim(email, ' '), 'N/A') AS email,
       if(active = 1, 'Active', 'Inactive') AS active_status,
       complete_addresses.* EXCLUDE (address_id),
       create_date::DATE AS customer_since
FROM current_customers
JOIN complete_addresses USING (address_id)
