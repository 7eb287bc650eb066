-- uses: rated_history
WITH both_ways AS (
    SELECT customer_id, rate_plan_id, cost,
           try_cast(base + (billable_units - origin) * slope AS DECIMAL(18, 6)) AS proposed
    FROM rated_history
    LEFT JOIN tariff_bands
           ON tariff = 'next' AND plan = rate_plan_id AND product = product_code
          AND billable_units > low AND billable_units <= high
)
SELECT customer_id, rate_plan_id,
       count(*) AS records,
       coalesce(sum(cost), 0)::DECIMAL(28, 6) AS current_cost,
       coalesce(sum(proposed), 0)::DECIMAL(28, 6) AS next_cost,
       (next_cost - current_cost)::DECIMAL(28, 6) AS cost_change,
       count(proposed) FILTER (cost IS NULL) AS newly_priced,
       count(cost) FILTER (proposed IS NULL) AS newly_unmatched
FROM both_ways
GROUP BY customer_id, rate_plan_id
