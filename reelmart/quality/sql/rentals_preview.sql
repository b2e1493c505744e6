SELECT * FROM rentals ORDER BY ALL NULLS FIRST LIMIT 5
