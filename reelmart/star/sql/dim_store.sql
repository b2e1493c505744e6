-- uses: dim_staff, placed_addresses
SELECT row_number() OVER (ORDER BY stores.store_id) AS store_key,
       stores.store_id,
       full_name AS manager_full_name,
       address,
       address2,
       district,
       coalesce(city, 'Unknown') AS city,
       coalesce(country, 'Unknown') AS country,
       postal_code,
       phone
FROM stores
LEFT JOIN dim_staff ON staff_id = manager_staff_id
LEFT JOIN placed_addresses USING (address_id)
