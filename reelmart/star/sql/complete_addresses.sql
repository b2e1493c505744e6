-- uses: placed_addresses
SELECT address_id,
       trim(COLUMNS(['address', 'address2', 'district', 'city', 'country']), ' '),
       postal_code,
       phone
FROM placed_addresses
WHERE country IS NOT NULL
