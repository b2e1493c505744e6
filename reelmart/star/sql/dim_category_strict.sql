-- uses: dim_category
SELECT * REPLACE (trim(category_name, ' ') AS category_name) FROM dim_category
