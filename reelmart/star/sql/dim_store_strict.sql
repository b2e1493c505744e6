-- uses: dim_staff_strict, complete_addresses
SELECT row_number() OVER (ORDER BY stores.store_id) AS store_key,
       stores.store_id,
       full_name AS manager_full_name,
       complete_addresses.* EXCLUDE (address_id)
FROM stores
JOIN dim_staff_strict ON staff_id = manager_staff_id
JOIN complete_addresses USING (address_id)
