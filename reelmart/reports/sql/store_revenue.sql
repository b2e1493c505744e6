-- uses: loaded_payments, dim_store
SELECT store_id, city, country, manager_full_name, sum(amount)::DECIMAL(22, 2) AS total_revenue,
       count(*) AS total_payments
FROM loaded_payments JOIN dim_store USING (store_id)
GROUP BY ALL
ORDER BY total_revenue DESC, store_id
