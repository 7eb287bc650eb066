-- uses: rated_history
WITH first_costs AS (
    SELECT DISTINCT customer_id,
           (record_type, product_code, duration_sec, volume) AS measures, cost AS first_cost
    FROM rated_history
), updated AS (
    SELECT *, feed = 'history' AS is_old, (record_type, product_code, duration_sec, volume) AS measures
    FROM priced_usage
    WHERE scope = 'history and files'
)
SELECT customer_id,
       count(*) FILTER (is_old) AS old_records,
       count(*) FILTER (NOT is_old) AS new_records,
       count(*) FILTER (is_old AND cost IS DISTINCT FROM first_cost) AS adjusted_records,
       coalesce(sum(first_cost) FILTER (is_old), 0)::DECIMAL(28, 6) AS cost_before,
       (coalesce(sum(cost) FILTER (is_old), 0) - cost_before)::DECIMAL(28, 6) AS adjustment,
       coalesce(sum(cost) FILTER (NOT is_old), 0)::DECIMAL(28, 6) AS new_cost,
       coalesce(sum(cost), 0)::DECIMAL(28, 6) AS cost_after
FROM updated LEFT JOIN first_costs USING (customer_id, measures)
GROUP BY customer_id
