-- uses: publish_business_reports, duration_by_film
FROM publish_business_reports
UNION ALL
SELECT 'duration_by_film', count(*), coalesce(sum(total_rentals), 0)::DECIMAL(22, 2) FROM duration_by_film
