-- uses: rated_history
SELECT usage_month, rate_plan_id,
       count(*) AS records,
       count(*) FILTER (units_source = 'mean') AS mean_filled,
       count(*) FILTER (units_source = 'zero') AS zero_filled,
       count(volume) FILTER (stored_status = 'needs_review') AS flagged_only,
       coalesce(sum(billable_units) FILTER (volume IS NULL), 0)::DECIMAL(28, 6) AS estimated_mb,
       coalesce(sum(cost) FILTER (volume IS NULL), 0)::DECIMAL(28, 6) AS estimated_cost,
       coalesce(sum(cost), 0)::DECIMAL(28, 6) AS total_cost,
       estimated_cost::DOUBLE / nullif(total_cost, 0)::DOUBLE AS estimated_share
FROM rated_history
WHERE record_type = 'data'
GROUP BY usage_month, rate_plan_id
