-- uses: rated_history
WITH cohorts AS (
    SELECT customer_id, date_trunc('month', activation_date)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM known_subscribers
    WHERE status = 'active' AND subscription_type = 'postpaid'
)
SELECT cohort_month, usage_month, cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       coalesce(sum(cost), 0)::DECIMAL(28, 6) AS revenue,
       active_customers / cohort_size AS active_share,
       revenue::DOUBLE / cohort_size AS revenue_per_subscriber
FROM rated_history JOIN cohorts USING (customer_id)
GROUP BY cohort_month, usage_month, cohort_size
