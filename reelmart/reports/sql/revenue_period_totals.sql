-- uses: loaded_payments
WITH labelled AS (
    SELECT *, strftime(payment_date, '%Y') AS y, y || '-Q' || quarter(payment_date) AS q,
           strftime(payment_date, '%Y-%m') AS m
    FROM loaded_payments
    WHERE payment_date IS NOT NULL
)
SELECT CASE WHEN m IS NOT NULL THEN 'month' WHEN q IS NOT NULL THEN 'quarter'
       WHEN y IS NOT NULL THEN 'year' ELSE 'all' END
           AS period_level,
       coalesce(m, q, y, 'all') AS period_label,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_revenue,
       count(*) AS total_payments,
       count(DISTINCT customer_id) AS unique_customers
FROM labelled
GROUP BY ROLLUP (y, q, m)
