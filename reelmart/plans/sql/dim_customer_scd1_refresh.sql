-- uses: dim_customer, placed_addresses, title_cased
WITH earlier AS (
    SELECT * FROM rental_customers
    WHERE last_update < TIMESTAMP '2024-07-01'
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_update DESC) = 1
), first_load AS (
    SELECT customer_id,
           row_number() OVER (ORDER BY customer_id) AS first_key,
           [
               given.cased || ' ' || surname.cased, coalesce(email, 'unknown@unknown.com'),
               CASE active WHEN 1 THEN 'Active' WHEN 0 THEN 'Inactive' END,
               coalesce(address, 'Unknown'), address2, coalesce(district, 'Unknown'), coalesce(city, 'Unknown'),
               coalesce(country, 'Unknown'), postal_code, phone, create_date::DATE::TEXT
           ] AS attributes
    FROM earlier
    LEFT JOIN placed_addresses USING (address_id)
    LEFT JOIN title_cased given ON given.raw = first_name
    LEFT JOIN title_cased surname ON surname.raw = last_name
)
SELECT coalesce(first_key, row_number() OVER (ORDER BY first_key NULLS LAST, customer_id)) AS customer_key,
       dim_customer.* EXCLUDE (customer_key),
       CASE
           WHEN first_key IS NULL THEN 'inserted'
           WHEN attributes IS DISTINCT FROM [
               full_name, email, active_status, address, address2, district, city, country, postal_code, phone,
               customer_since::TEXT
           ] THEN 'updated'
           ELSE 'unchanged'
       END AS change_type
FROM dim_customer LEFT JOIN first_load USING (customer_id)
