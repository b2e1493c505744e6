-- uses: top_films_by_rentals, category_popularity, store_rentals, top_customers_by_rentals, monthly_rentals
-- uses: staff_performance, geographic_activity, duration_by_category, late_return_films, top_actors
-- uses: top_films_by_revenue, store_revenue, top_customers_by_revenue, monthly_revenue, store_scorecard
-- uses: unreturned_rentals, unreturned_exposure
WITH published(report_name, row_count, summed) AS (
    SELECT 'top_films_by_rentals', count(*), sum(total_rentals)::DECIMAL(22, 2) FROM top_films_by_rentals
    UNION ALL SELECT 'category_popularity', count(*), sum(total_rentals)::BIGINT FROM category_popularity
    UNION ALL SELECT 'store_rentals', count(*), sum(total_rentals)::BIGINT FROM store_rentals
    UNION ALL SELECT 'top_customers_by_rentals', count(*), sum(total_rentals)::BIGINT FROM top_customers_by_rentals
    UNION ALL SELECT 'monthly_rentals', count(*), sum(total_rentals)::BIGINT FROM monthly_rentals
    UNION ALL SELECT 'staff_performance', count(*), sum(total_rentals)::BIGINT FROM staff_performance
    UNION ALL SELECT 'geographic_activity', count(*), sum(total_rentals)::BIGINT FROM geographic_activity
    UNION ALL SELECT 'duration_by_category', count(*), sum(total_rentals)::BIGINT FROM duration_by_category
    UNION ALL SELECT 'late_return_films', count(*), sum(total_rentals)::BIGINT FROM late_return_films
    UNION ALL SELECT 'top_actors', count(*), sum(total_rentals)::BIGINT FROM top_actors
    UNION ALL SELECT 'top_films_by_revenue', count(*), sum(total_revenue) FROM top_films_by_revenue
    UNION ALL SELECT 'store_revenue', count(*), sum(total_revenue) FROM store_revenue
    UNION ALL SELECT 'top_customers_by_revenue', count(*), sum(total_revenue) FROM top_customers_by_revenue
    UNION ALL SELECT 'monthly_revenue', count(*), sum(total_revenue) FROM monthly_revenue
    UNION ALL SELECT 'store_scorecard', count(*), sum(total_revenue) FROM store_scorecard
    UNION ALL SELECT 'unreturned_rentals', count(*), sum(replacement_cost) FROM unreturned_rentals
    UNION ALL SELECT 'unreturned_exposure', count(*), sum(total_replacement_value) FROM unreturned_exposure
)
SELECT report_name, row_count, coalesce(summed, 0)::DECIMAL(22, 2) AS control_total FROM published
