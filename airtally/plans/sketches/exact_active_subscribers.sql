-- uses: stored_usage
-- The true counts that the daily sketches estimate.
SELECT cell_id, usage_month, count(*) AS records, count(DISTINCT customer_id) AS subscribers
FROM stored_usage
WHERE customer_id IS NOT NULL
GROUP BY CUBE (cell_id, usage_month)
