-- uses: rated_history
SELECT usage_month,
       grouping(region, rate_plan_id, product_code)::INTEGER AS total_mask,
       region, rate_plan_id, product_code,
       count(*) AS records,
       count(*) - count(cost) AS unmatched_records,
       count(DISTINCT customer_id) AS customers,
       coalesce(sum(cost), 0)::DECIMAL(28, 6) AS revenue
FROM rated_history
GROUP BY usage_month, CUBE (region, rate_plan_id, product_code)
